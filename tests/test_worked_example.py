"""Worked example on a hand-checkable dataset, showing where the results of the three data models differ."""

from datetime import datetime

import pytest

from shopreach.analytics import favourites
from shopreach.frames import count_rows_by_frame
from shopreach.models.documents import COLLECTION_SCHEMAS
from shopreach.models.graph import EDGE_SCHEMAS, VERTEX_SCHEMAS
from shopreach.models.shop import Shop
from shopreach.quality import constraints
from shopreach.schemas import ROW_ORDER, TABLES
from tests.shops import STRANGER, A, B, C, client, with_row_order, write_shop
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def shop(spark, tiny_shop):
    return Shop(spark, tiny_shop)


def test_models_match_declared_schemas(shop):
    models = [
        (shop.tables, {name: table.schema for name, table in TABLES.items()}),
        (shop.documents, COLLECTION_SCHEMAS),
        (shop.graph, VERTEX_SCHEMAS | EDGE_SCHEMAS),
    ]
    for dfs, schemas in models:
        actual = {
            name: df.drop(ROW_ORDER).schema.simpleString() for name, df in dfs.items()
        }
        assert actual == {
            name: schema.simpleString().replace(",row_ord:bigint", "")
            for name, schema in schemas.items()
        }


def test_cleaned_tables(shop):
    assert_rows_equal(shop.tables["users"], [(A,), (B,), (C,)])
    assert_rows_equal(
        shop.tables["user_devices"],
        [
            (client(A), A, 1, datetime(2021, 1, 5), "desktop", "mail.example", None),
            (client(A, 2), A, 2, None, None, None, None),
            (client(B), B, 1, None, None, None, "android"),
        ],
    )
    assert_rows_equal(shop.tables["user_friends"], [(A, B), (A, STRANGER), (C, C)])
    assert_rows_equal(shop.tables["categories"], [(1, "a.y"), (2, "c.z"), (3, None)])
    assert_rows_equal(
        shop.tables["products"].select("id", "brand"),
        [("10_1", "acme"), ("10_2", "acme"), ("11_1", None), ("12_3", "zed")],
    )


def test_user_documents_nest_friends_and_devices(shop):
    documents_df = shop.documents["users"].select(
        "user_id", "friends", "devices.stream"
    )
    assert_rows_equal(
        documents_df,
        [(A, [B, STRANGER], ["", ""]), (B, [A], ["android"]), (C, [C], [])],
    )


def test_graph_drops_dangling_edges(shop):
    expected_counts = {
        "Product": 3,
        "FRIEND_WITH": 3,
        "BELONGS_TO": 4,
        "SENT_MESSAGE": 5,
        "PERFORMED_EVENT": 6,
    }
    assert_rows_equal(
        count_rows_by_frame({name: shop.graph[name] for name in expected_counts}),
        expected_counts.items(),
    )


def test_product_in_two_categories_is_ranked_once_in_tables_and_twice_in_documents(
    shop,
):
    top_rows = [(client(B), 10, 1, "a.y", 3), (client(B), 10, 2, "c.z", 3)]
    assert_rows_equal(
        favourites.favourites_from_tables(shop.tables, k=2),
        [*top_rows, (client(B), 11, 1, "a.y", 1)],
    )
    assert (
        favourites.favourites_from_documents(shop.documents, k=2).collect() == top_rows
    )


def test_orphans_are_reported(shop):
    assert_rows_equal(
        constraints.orphans(shop.tables),
        [
            ("messages", "campaign_type_id", "bulk_7", "campaigns", 1),
            ("events", "user_id", str(STRANGER), "users", 1),
            ("user_friends", "user_id_2", str(STRANGER), "users", 1),
        ],
    )


def test_strict_checks_fail_only_on_violations(spark, shop, odd_shop):
    valid_tables, invalid_tables = (
        {"messages": dataset.tables["messages"]}
        for dataset in (shop, Shop(spark, odd_shop))
    )
    for check in (constraints.repeated_keys, constraints.required_nulls):
        check(valid_tables, strict=True)
        with pytest.raises(constraints.ConstraintError, match="messages"):
            check(invalid_tables, strict=True)
    with pytest.raises(constraints.ConstraintError, match="bulk_7"):
        constraints.orphans(shop.tables, strict=True)
    with pytest.raises(constraints.ConstraintError, match="oops"):
        constraints.find_unparseable_values(shop.raw, strict=True)
