"""Main text of web pages by the maximum-scoring run of words and tags.

A page is read as one sequence of words and tags. Words score by the part of the page they
stand in, tags score negative, and one pass finds the contiguous run with the highest sum:
the densest stretch of article text. The run is then completed to the element it lies in.

The scores are learnt from pages that label their article with ``<article>`` or ``<main>``:
how often the words under an element name or a class name belong to such an article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lineloom.llm.words import map_texts
from lineloom.sources.tables import read_table

#: Labelled pages that the scores are learnt from, and their largest size.
SAMPLE_PAGES, SAMPLE_PAGE_BYTES = 500, 256 << 10

ARTICLE_ELEMENTS = {"article", "main"}
#: Elements whose content is never shown as text.
HIDDEN_ELEMENTS = "script|style|template|noscript|svg|iframe|textarea|select|title|object"
BLOCK_ELEMENTS = set(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold an article together where nothing names it.
CONTAINERS = {"body", "div", "section", "td"}
VOID_ELEMENTS = set("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of a page beside its article, as element names and as words in class, id or role.
OTHER_PARTS = set(
    "ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs button comment comments consent cookie cookies "
    "dialog disqus footer form header menu modal nav navbar navigation newsletter notice popup promo related "
    "reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say where or how such a part stands, not what it is about.
PLACES = set(
    "area article bar block bottom box btn col column container content entry global group inner item items left links list "
    "main middle outer page panel post posts primary right row secondary section site slot top unit wrap wrapper".split()
)
#: Words a class name may begin with to say that a page has such a part, not that it is one.
MENTIONS = {"has", "no", "with", "without", "show", "hide"}

#: Open elements that a start tag ends although nothing closes them, and those that it can't reach beyond.
IMPLIED_ENDS = {
    **dict.fromkeys(BLOCK_ELEMENTS, {"p"}),
    "li": {"li", "p"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd", "p"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "caption"}),
    "tr": {"tr", "td", "th", "caption"},
    **dict.fromkeys(["tbody", "thead", "tfoot"], {"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}),
}
ENDS_STOP_AT = {"table", "ul", "ol", "dl", "button"}
CELLS = {"td", "th", "caption"}

# Words that a part known by name counts as having been seen with, before any page is read.
_KNOWN = 10_000
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"""|<({HIDDEN_ELEMENTS})(?=[\s/>])(?:[^<>"']|"[^"]*"|'[^']*')*+(?:(?<=/)>|(?<!/)>.*?(?:</\1\s*>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^<>]*>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def part_names(element: str, attributes: str) -> list[str]:
    """The element's name and those of its class, id and role that tell what part it is.

    A name such as ``cookie-notice`` or ``ad-box`` counts as each of its words. One with any
    other word, such as ``social-science``, is a name of its own.
    """
    if element in ("html", "body"):
        return []
    names = [element]
    for match in _NAMES.finditer(attributes) if attributes else ():
        for value in "".join(filter(None, match.groups())).lower().split():
            words = [w for w in re.split(r"[^a-z]+", value) if w]
            if words and words[0] not in MENTIONS:
                is_known = OTHER_PARTS.intersection(words) and set(words) <= OTHER_PARTS | PLACES
                names += ["." + w for w in (words if is_known else ["-".join(words)])]
    return names


@dataclass
class Run:
    """Text between two tags: the element that decides its part, and the tags before it.

    ``names`` links the part names of the innermost element to those of its parents.
    """

    text: str
    n_words: int
    names: tuple
    part: int
    score: float
    tags: int
    new_block: bool


@dataclass
class PageScores:
    """Log-odds of belonging to the article: of words by the part they are in, and of tags."""

    parts: dict[str, float] = field(default_factory=dict)
    word: float = 1.0
    tag: float = -1.0

    def part(self, names: Iterable[str]) -> float:
        """Score of an element: its least article-like name, if any is telling; else 0."""
        known = []
        for name in names:
            plain = name.lstrip(".")
            if name in ARTICLE_ELEMENTS:
                known.append(self.parts.get(name, 3.0))
            elif name.startswith(".") or plain in OTHER_PARTS:
                known.append(self.parts.get(name, -3.0 if plain in OTHER_PARTS else 0.0))
        telling = [k for k in known if abs(k) >= 2]
        return min(telling, default=0.0)


def page_runs(page: str, scores: PageScores) -> list[Run]:
    """The runs of text of a page, in order. Unclosed and stray tags are tolerated."""
    runs: list[Run] = []
    # Open elements: name, part names so far, number of the deciding element, its score.
    stack: list[tuple[str, tuple, int, float]] = [("", (), 0, 0.0)]
    opened: Counter[str] = Counter()
    position, tags, new_block, number = 0, 0, True, 0

    def add(text: str) -> None:
        nonlocal tags, new_block
        text = html.unescape(text) if "&" in text else text
        _, names, part, score = stack[-1]
        runs.append(Run(text, len(text.split()), names, part, score, tags, new_block))
        tags, new_block = 0, False

    def close_implied(element: str) -> None:
        ends = IMPLIED_ENDS.get(element, ())
        if not any(opened[name] for name in ends):
            return
        last = len(stack)
        for i in range(len(stack) - 1, 0, -1):
            name = stack[i][0]
            if name in ends:
                last = i
            elif name in ENDS_STOP_AT or name in CELLS:
                break
        opened.subtract(name for name, *_ in stack[last:])
        del stack[last:]

    for match in _TOKEN.finditer(page):
        if match.start() > position:
            add(page[position : match.start()])
        position = match.end()
        closing, element, attributes = match.group(2, 3, 4)
        if not element:
            continue
        element = element.lower()
        tags += 1
        if element == "br":
            add(" ")
        new_block = new_block or element in BLOCK_ELEMENTS
        if not closing:
            close_implied(element)
        if closing:
            while opened[element]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == element:
                    break
        elif element not in VOID_ELEMENTS and not attributes.endswith("/"):
            number += 1
            _, names, part, score = stack[-1]
            own = part_names(element, attributes)
            decided = scores.part(own)
            # What stands inside a menu or a notice stays part of it.
            if decided and score >= 0:
                part, score = number, decided
            elif not score and element in CONTAINERS:
                part = number
            stack.append((element, (own, names), part, score))
            opened[element] += 1
    if position < len(page):
        add(page[position:])
    return runs


def best_region(runs: list[Run], scores: PageScores) -> slice:
    """The contiguous runs with the highest sum of words and the tags between them; of equals the first.

    Words of other parts weigh as one tag each, up to a limit, so that a long notice inside an
    article does not split it.
    """
    best, region, total, first = 0.0, slice(0, 0), 0.0, 0
    for i, run in enumerate(runs):
        total += run.tags * scores.tag
        if total <= 0:
            total, first = 0.0, i
        total += run_score(run, scores)
        if total > best:
            best, region = total, slice(first, i + 1)
    return region


def run_score(run: Run, scores: PageScores) -> float:
    return run.n_words * scores.word if run.score >= 0 else max(-5, -run.n_words) * abs(scores.tag)


def main_text(page: str, scores: PageScores) -> str:
    """Blocks of the article joined by line breaks, white space within a block as one space."""
    runs = page_runs(page, scores)
    chosen = {run.part for run in runs[best_region(runs, scores)] if run.score >= 0 and run.n_words}
    blocks: list[list[str]] = [[]]
    for run in runs:
        if run.new_block:
            blocks.append([])
        if run.score >= 0 and run.part in chosen:
            blocks[-1].append(run.text)
    return "\n".join(text for block in blocks if (text := " ".join("".join(block).split())))


def _all_names(names: tuple) -> set[str]:
    found: set[str] = set()
    while names:
        own, names = names
        found.update(own)
    return found


def learn(pages: Iterable[str]) -> PageScores:
    """Scores from pages that label their article; pages without a label teach nothing."""
    inside, outside = Counter(), Counter()
    for page in pages:
        runs = [(run, _all_names(run.names)) for run in page_runs(page, PageScores())]
        if not any(ARTICLE_ELEMENTS & names for _, names in runs):
            continue
        for run, names in runs:
            count = inside if ARTICLE_ELEMENTS & names and run.score > 0 else outside
            count["words"] += run.n_words
            count["tags"] += run.tags
            for name in names:
                count[name] += run.n_words
    if not inside["words"] or not outside["words"]:
        return PageScores()

    def odds(name: str) -> float:
        known = _KNOWN if name.lstrip(".") in OTHER_PARTS else 0
        return math.log((inside[name] + 50) / (outside[name] + 50 + known))

    names = {n for n in inside | outside if n not in ("words", "tags")}
    share = [(c["words"] + 1) / (c["words"] + c["tags"] + 2) for c in (inside, outside)]
    return PageScores(
        {name: odds(name) for name in names},
        max(0.1, math.log(share[0] / share[1])),
        min(-0.1, math.log((1 - share[0]) / (1 - share[1]))),
    )


def fit(pages: DataFrame, n_pages: int = SAMPLE_PAGES) -> PageScores:
    """Learn from at most ``n_pages`` different labelled pages, drawn by the hash of their content.

    Hashes are drawn first, so only the drawn pages are gathered, each once however often it
    repeats. Without labelled pages the scores are those of ``PageScores()``.
    """
    labelled = pages.select("html", F.xxhash64("html").alias("hash")).where(
        F.col("html").rlike("(?i)<(article|main)[ >]") & (F.octet_length("html") <= SAMPLE_PAGE_BYTES)
    )
    drawn = [row.hash for row in labelled.select("hash").distinct().orderBy("hash").limit(n_pages).collect()]
    if not drawn:
        return PageScores()
    found = labelled.where(F.col("hash").isin(drawn)).groupBy("hash").agg(F.min("html").alias("html"))
    return learn(row.html for row in found.orderBy("hash").collect())


def extract(pages: DataFrame, scores: PageScores, into: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the main text of each page's whole ``html``; a NULL page or one without text gives ''.

    Every row gets its own text, repeated ones too. ``keep`` names the columns to return
    (default: all); ``into`` must not be among them.
    """

    def prepare() -> Callable[[pa.Array], pa.Array]:
        return lambda pages: pa.array([main_text(page or "", scores) for page in pages.to_pylist()], pa.string())

    return map_texts(pages, "html", into, StringType(), prepare, keep)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length of every stored page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = extract(pages, fit(pages), keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
