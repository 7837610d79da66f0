"""Synthetic pages with known main text, used to train the extractor when no labelled pages are available.

The words are random. The layouts vary as they do on the web: whether sections are marked by semantic tags, by class
names or not at all, how they are nested and ordered, and how long each is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from random import Random

from shopreach.llm.page_tree import HINT_WORDS, Hint

_TAGGED, _NAMED, _UNMARKED = range(3)


class _SyntheticPage:
    """A randomly generated page. ``lines`` accumulates the main text during generation."""

    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._style = rng.choice([_TAGGED, _TAGGED, _NAMED, _NAMED, _UNMARKED])
        self.lines: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, build: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        suffixes = ["", "", "", "", "", "", ",", "."] if self._chance(0.8) else [""]
        stems = (
            f"{self._random.getrandbits(self._random.randint(6, 32)):x}"
            for _ in range(count)
        )
        return " ".join(stem + self._random.choice(suffixes) for stem in stems)

    def _wrapped(self, inner: str) -> str:
        while self._chance(0.25):
            inner = "<{0}>{1}</{0}>".format(
                self._random.choice(["div", "div", "section"]), inner
            )
        return inner

    def _part(
        self, inner: str, tag: str, hint: Hint, always_marked: bool = False
    ) -> str:
        """Render a section using the page's markup style."""
        is_unmarked = not always_marked and (
            self._style == _UNMARKED or self._chance(0.1)
        )
        tag = tag if self._style == _TAGGED and not is_unmarked else "div"
        use_class_hint = not is_unmarked and (
            tag in ("div", "section") or self._chance(0.3)
        )
        prefix = (
            self._random.choice(["", "", "", "site-", "main-", "post-"])
            if hint == Hint.FURNITURE
            else ""
        )
        class_name = (
            prefix + self._random.choice(HINT_WORDS[hint]) if use_class_hint else "box"
        )
        return f'<{tag} class="{class_name}">{self._wrapped(inner)}</{tag}>'

    def _links(self, max_words: int) -> str:
        item, wrapper = self._random.choice(
            [("<li>{}</li>", "<ul>{}</ul>"), ("{} | ", "{}"), ("<p>{}</p>", "{}")]
        )
        return wrapper.format(
            self._some(lambda: item.format(f"<a>{self._words(1, max_words)}</a>"), 1, 7)
        )

    def _remark(self, max_words: int = 50) -> str:
        text = self._words(2, max_words) + self._some(
            lambda: f" <a>{self._words(1, 3)}</a>", 0, 1
        )
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _menu(self) -> str:
        return self._part(self._links(2), "nav", Hint.FURNITURE)

    def _masthead(self) -> str:
        template = self._random.choice(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>"]
        )
        inner = template.format(self._words(1, 4)) + self._some(
            lambda: self._remark(15), 0, 1
        )
        return self._part(inner + self._some(self._menu, 0, 1), "header", Hint.HEADER)

    def _notice(self, always_marked: bool = False) -> str:
        return self._part(self._remark(), "div", Hint.FURNITURE, always_marked)

    def _sidebar(self, always_marked: bool = False) -> str:
        def build_widget() -> str:
            return f"<h3>{self._words(1, 3)}</h3>" + (
                self._links(9) if self._chance(0.6) else self._remark(90)
            )

        return self._part(
            self._some(build_widget, 1, 2), "aside", Hint.FURNITURE, always_marked
        )

    def _form(self, always_marked: bool = False) -> str:
        return f"<form>{self._some(self._remark, 0, 2)}<label>{self._words(1, 4)}</label><input></form>"

    def _footer(self, always_marked: bool = False) -> str:
        inner = self._remark() + self._some(lambda: self._links(2), 0, 1)
        return self._part(inner, "footer", Hint.FURNITURE, always_marked)

    def _comments(self, always_marked: bool = False) -> str:
        tag = self._random.choice(
            ["div", "li", "div" if self._style == _UNMARKED else "article"]
        )

        def build_comment() -> str:
            text = self._words(3, 40 if self._style == _UNMARKED else 200)
            return f"<{tag}><a>{self._words(1, 2)}</a><p>{text}</p></{tag}>"

        inner = self._some(lambda: f"<h2>{self._words(1, 2)}</h2>", 0, 1) + self._some(
            build_comment, 1, 5
        )
        return self._part(
            inner, "section", Hint.FURNITURE, always_marked or tag == "article"
        )

    def _kept(self, template: str, min_words: int, max_words: int) -> str:
        self.lines.append(self._words(min_words, max_words))
        words = self.lines[-1].split()
        if self._chance(0.2):
            link_start = self._random.randrange(len(words))
            words[link_start] = "<a>" + words[link_start]
            words[min(link_start + self._random.randrange(6), len(words) - 1)] += "</a>"
        return template.format(" ".join(words))

    def _passage(self) -> str:
        def build_row() -> str:
            return (
                "<tr>"
                + self._some(lambda: self._kept("<td>{}</td>", 1, 5), 2, 3)
                + "</tr>"
            )

        builder_weights = {
            lambda: self._kept("<p>{}</p>", 15, 150): 12,
            lambda: self._kept("<p>{}</p>", 1, 15): 4,
            lambda: self._kept("<h2>{}</h2>", 1, 8): 2,
            lambda: self._kept("<div>{}</div>", 3, 100): 1,
            lambda: self._kept("<blockquote><p>{}</p></blockquote>", 5, 60): 1,
            lambda: self._kept(
                "<figure><img><figcaption>{}</figcaption></figure>", 2, 15
            ): 0.5,
            lambda: "<ul>"
            + self._some(lambda: self._kept("<li>{}</li>", 1, 25), 2, 5)
            + "</ul>": 1,
            lambda: "<table>" + self._some(build_row, 1, 3) + "</table>": 0.5,
            lambda: "<section>" + self._some(self._passage, 1, 4) + "</section>": 1,
            lambda: self._random.choice([self._notice, self._sidebar, self._form])(
                always_marked=True
            ): 1.5,
        }
        return self._random.choices(
            list(builder_weights), list(builder_weights.values())
        )[0]()

    def _title(self) -> str:
        return self._kept("<h1>{}</h1>", 1, 12) + (
            self._kept("<p>{}</p>", 2, 20) if self._chance(0.15) else ""
        )

    def _article(self) -> str:
        is_unmarked = self._style == _UNMARKED
        outer_title = self._title() if self._chance(0.1) else ""
        title = self._title() if not outer_title and self._chance(0.9) else ""
        if title and self._chance(0.25):
            title = self._part(title, "header", Hint.HEADER)
        intro = self._kept(
            self._random.choice(["<p>{}</p>"] * 5 + ["{}<br>"]),
            30 if is_unmarked else 1,
            150,
        )
        body = self._wrapped(
            intro
            + self._some(self._passage, 3 * is_unmarked, self._random.choice([3, 12]))
        )
        boilerplate = "".join(
            build(always_marked=True)
            for build in (self._footer, self._comments)
            if self._chance(0.15)
        )
        return outer_title + self._part(
            title + body + boilerplate, "article", Hint.ARTICLE
        )

    def html(self) -> str:
        """Generate the page's HTML."""

        def sample_sections(probability: float, *builders: Callable[[], str]) -> str:
            return "".join(
                build()
                for build in self._random.sample(builders, len(builders))
                if self._chance(probability)
            )

        column = sample_sections(0.15, self._menu, self._notice) + self._article()
        column += sample_sections(
            0.25, self._comments, self._sidebar, self._form, self._notice
        )
        column = self._part(column, "main", Hint.MAIN) if self._chance(0.5) else column
        columns = [
            sample_sections(0.2, self._sidebar, self._menu),
            column,
            sample_sections(0.3, self._sidebar, self._comments),
        ]
        layout = (
            "<table><tr><td>{}<td>{}<td>{}</table>" if self._chance(0.08) else "{}{}{}"
        ).format(*columns)
        body = sample_sections(
            0.6, self._masthead, self._menu, self._notice
        ) + self._wrapped(layout)
        body = self._wrapped(
            body
            + sample_sections(0.85, self._footer)
            + sample_sections(0.15, self._notice, self._form)
        )
        wrapper = self._random.choices(
            ["{}", "<form>{}</form>", '<div class="sidebar-left">{}</div>'], [20, 1, 1]
        )[0]
        return f"<html><body>{wrapper.format(body)}</body></html>"


def generate_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``count`` synthetic pages as ``(html, main_text)`` pairs."""
    rng = Random(seed)
    for _ in range(count):
        page = _SyntheticPage(rng)
        yield page.html(), "\n".join(page.lines)
