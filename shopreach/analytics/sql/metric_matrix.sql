SELECT
    l_returnflag,
    avg(l_quantity) FILTER (isfinite(l_quantity)) AS l_quantity,
    avg(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS l_extendedprice,
    avg(l_discount) FILTER (isfinite(l_discount)) AS l_discount,
    avg(l_tax) FILTER (isfinite(l_tax)) AS l_tax
FROM lineitem
GROUP BY l_returnflag
