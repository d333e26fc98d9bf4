"""Synthetic labelled pages in common layouts, to train the extractor on regions a crawl sample lacks.

The text is placeholder content: only its length and markup matter.
"""

from random import Random

from casetide.llm.page_blocks import LABEL_ATTRIBUTE, REGION_KEYWORDS

# The semantic HTML tag for each region that has one.
SEMANTIC_TAGS = {
    "content": "article",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "form": "form",
    "footer": "footer",
}
# Regions are identified by semantic tags, by class names, or not at all.
MARKUP_STYLES = ("semantic", "named", "plain", "semantic", "plain")
MAIN_LABEL_ATTRIBUTE = f'{LABEL_ATTRIBUTE}="main"'
BOILERPLATE_LABEL_ATTRIBUTE = f'{LABEL_ATTRIBUTE}="boilerplate"'


def generate_starter_pages(count: int = 900, seed: int = 0) -> list[str]:
    """Generate pages with common boilerplate regions around and inside an article."""
    rng = Random(seed)
    return [
        _PageGenerator(rng, MARKUP_STYLES[i % len(MARKUP_STYLES)]).page()
        for i in range(count)
    ]


class _PageGenerator:
    def __init__(self, rng: Random, style: str):
        self._random, self._style = rng, style
        self._has_classes = self._happens(0.5)

    def page(self) -> str:
        content = self._article() if self._happens(0.95) else ""
        content = (
            self._some("menu", "advert", chance=0.2)
            + content
            + self._some("comments", "form")
        )
        if self._style != "plain":
            wrappers = ["{}", "<main>{}</main>", '<div id="content">{}</div>']
            content = self._one_of(*wrappers).format(
                content + self._some("sidebar", chance=0.3)
            )
        before = self._some("notice", "header", "menu", "advert")
        before += self._some("sidebar", chance=0.2)
        after = self._some("sidebar", "advert", "notice") + self._some(
            "footer", chance=0.8
        )
        wrappers = ["{}", "{}", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>"]
        if self._style == "semantic" and self._happens(0.1):
            wrappers = ["<form>{}</form>", '<div class="with-sidebar">{}</div>']
        return f"<div {BOILERPLATE_LABEL_ATTRIBUTE}>{self._one_of(*wrappers).format(before + content + after)}</div>"

    def _article(self) -> str:
        has_region_markup = self._style != "plain"
        heading_level = self._one_of(1, 1, 1, 2)
        title = f"<h{heading_level} {MAIN_LABEL_ATTRIBUTE}>{self._words(1, 12)}</h{heading_level}>"
        n_parts = self._random.randint(1 if has_region_markup else 3, 10)
        if not has_region_markup and self._happens(0.12):
            paragraphs = "".join(
                f"<p>{self._prose(8, 120)}</p>" for _ in range(n_parts)
            )
            # Use an inline element to label these blocks without adding a block-level parent.
            return f"<font {MAIN_LABEL_ATTRIBUTE}>{title}{paragraphs}</font>"
        header_template = self._one_of(
            "<header>{}</header>", '<div class="post-header">{}</div>'
        )
        title = self._one_of(
            title,
            title,
            title,
            header_template.format(title) if has_region_markup else title,
            "",
        )
        body = self._arranged(
            [
                self._body_part(has_region_markup) + self._insertion()
                for _ in range(n_parts)
            ]
        )
        if self._happens(0.1):
            body += f"<font {BOILERPLATE_LABEL_ATTRIBUTE}><h2>Comments</h2>{self._thread(100)}</font>"
        if has_region_markup and self._happens(0.1):
            return f"<main>{title}{self._region('content', body, MAIN_LABEL_ATTRIBUTE, self._style)}</main>"
        return self._region("content", title + body, MAIN_LABEL_ATTRIBUTE, self._style)

    def _arranged(self, parts: list[str]) -> str:
        """Join the parts as is, wrap them in containers, or replace them with text without ``p`` tags."""
        if self._happens(0.15):
            paragraph_template = self._one_of("{}<br><br>", "<div>{}</div>")
            return "".join(
                paragraph_template.format(self._prose(5, 120)) for _ in parts
            )
        if self._happens(0.55):
            return "".join(parts)
        group_size = self._one_of(1, 2, 4, len(parts))
        tag = self._one_of("div", "div", "section")
        opening_tag = f"<{tag}{self._meaningless_class()}>"
        groups = [
            "".join(parts[i : i + group_size]) for i in range(0, len(parts), group_size)
        ]
        return "".join(f"{opening_tag}{group}</{tag}>" for group in groups)

    def _body_part(self, has_region_markup: bool) -> str:
        phrase = self._words(1, 8)
        prose = self._prose(1 if has_region_markup else 8, 120)
        variants = [
            f"<h2>{phrase}</h2><p>{prose}</p>",
            f"<section><h3>{phrase}</h3><p>{prose}</p></section>",
            f"<p>{prose} {self._link()} {phrase}</p>",
            f"<p>{self._link()}</p>" if has_region_markup else f"<p>{prose}</p>",
            f"<p>&copy; {phrase}</p>" if has_region_markup else f"<p>{phrase}</p>",
            f"<ul><li>{phrase}</li><li>{self._prose(2, 20)}</li></ul>",
            f"<ol><li>{self._prose(2, 20)}</li><li>{phrase}</li></ol>",
            f"<blockquote><p>{prose}</p></blockquote>",
            f"<pre>{self._words(3, 40)}</pre>",
            f"<div>{prose}</div>",
            f"<figure><figcaption>{phrase}</figcaption></figure>",
            f"<table><tr><th>{phrase}</th><td>{self._words(1, 4)}</td></tr></table>",
        ]
        return f"<p>{prose}</p>" if self._happens(0.6) else self._one_of(*variants)

    def _insertion(self) -> str:
        """Generate optional in-article boilerplate, identifiable only by its markup or links."""
        if self._happens(0.03):
            links = " | ".join(self._link() for _ in range(self._one_of(1, 4)))
            return f"<div {BOILERPLATE_LABEL_ATTRIBUTE}>{links}</div>"
        style = self._one_of("semantic", "named")
        sampled_regions = [
            region for region in [*REGION_KEYWORDS][:-1] if self._happens(0.02)
        ]
        return "".join(self._boilerplate(region, style) for region in sampled_regions)

    def _some(self, *regions: str, chance: float = 0.5) -> str:
        """Sample boilerplate regions to surround an article, mostly in the page's markup style."""
        sampled_regions = [region for region in regions if self._happens(chance)]
        styles = [
            self._style if self._happens(0.7) else self._one_of(*MARKUP_STYLES)
            for _ in sampled_regions
        ]
        return "".join(map(self._boilerplate, sampled_regions, styles))

    def _boilerplate(self, region: str, style: str) -> str:
        has_region_markup = style != "plain"
        phrase = self._words(1, 4)
        prose = self._prose(3, 100 if has_region_markup else 40)
        links = [self._link() for _ in range(self._random.randint(2, 6))]
        link_list = f"<ul><li>{'<li>'.join(links)}</ul>"
        thread = (
            self._thread(100, as_articles=self._happens(0.3))
            if has_region_markup
            else self._thread(50)
        )
        tag = "article" if self._style == "semantic" else "div"
        teasers = "".join(
            f"<{tag}><h3>{link}</h3><p>{self._prose(5, 25)}</{tag}>" for link in links
        )
        about = self._one_of(f"<h2>{phrase}</h2><p>{prose}</p>", prose)
        variants = {
            "header": [
                f"<h1>{phrase}</h1>",
                f"<p>{prose}</p>",
                links[0] + link_list,
                phrase,
            ],
            "menu": [link_list, " | ".join(links), f"<p>{phrase}</p>{link_list}"],
            "sidebar": [f"<h3>{phrase}</h3>{link_list}", about, about, teasers],
            "advert": [prose, f"<p>{prose}</p>", links[0], f"Sponsored: {phrase}"],
            "notice": [
                prose,
                f"<p>{prose} {links[0]}</p><button>OK</button>",
                "We use cookies.",
            ],
            "form": [
                f"<label>{phrase}</label><input><button>{phrase}</button>",
                f"<p>{prose}</p>",
            ],
            "comments": [
                thread,
                f"<h2>{phrase}</h2>{thread}",
                f"<h3>Comments</h3>{thread}",
            ],
            "footer": [
                f"&copy; {prose}",
                f"<p>{prose}</p>",
                f"{link_list}<p>&copy; {phrase}</p>",
            ],
        }
        return self._region(
            region, self._one_of(*variants[region]), BOILERPLATE_LABEL_ATTRIBUTE, style
        )

    def _thread(self, max_words: int, as_articles: bool = False) -> str:
        comment_template = self._one_of(
            "<p>{}</p>", "<ol><li>{}</ol>", "<div><b>name</b><p>{}</div>"
        )
        if as_articles:
            comment_template = "<article><h4>name</h4><p>{}</p></article>"
        n_comments = self._random.randint(2, 6)
        return "".join(
            comment_template.format(self._prose(3, max_words))
            for _ in range(n_comments)
        )

    def _region(self, region: str, inner_html: str, label_attr: str, style: str) -> str:
        tag, class_attr = "div", self._meaningless_class()
        if style == "semantic" and region in SEMANTIC_TAGS:
            tag = SEMANTIC_TAGS[region]
        elif style != "plain":
            tag = self._one_of("div", "div", "section")
            class_attr = f' class="{self._one_of(*REGION_KEYWORDS[region].split())}"'
            tag = self._one_of(tag, "p") if "<" not in inner_html else tag
        elif self._happens(0.3):
            inner_html = f"<table><tr><td>{inner_html}</td></tr></table>"
        return f"<{tag}{class_attr} {label_attr}>{inner_html}</{tag}>"

    def _meaningless_class(self) -> str:
        return f' class="c{self._random.randrange(100)}"' * self._has_classes

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            ["text"]
            * round(min_words * (max_words / min_words) ** self._random.random())
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * self._happens(0.85)

    def _link(self) -> str:
        return f'<a href="/">{self._words(1, 8)}</a>'

    def _one_of[T](self, *options: T) -> T:
        return self._random.choice(options)

    def _happens(self, chance: float) -> bool:
        return self._random.random() < chance
