"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's events.  Each block of text
becomes a line with its number of characters and tags.  The ratio of the two
is smoothed over neighbouring lines with a Gaussian, and a threshold between
the two clusters of ratios tells content from furniture.  The element that
holds most of the content lines' text is the content region: its lines are all
kept, short ones too, except those in elements that mark themselves as
furniture, such as menus, footers and reader comments.  A mark on an element
around the article or most of the text describes the page, so it hides nothing.  Where that element is
no article, the text may be spread over several elements, so everything from
the headline to the last content line is kept as well, without lines of links.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td
tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
HIDDEN = frozenset("""head title style script noscript template iframe object svg canvas audio video select option
button textarea input nav aside footer header menu dialog""".split())
SECTIONS = frozenset("article main section div body td html".split())
# Elements that an opening tag of the same kind ends when it was left open.
SELF_CLOSING = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
                "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in a class, id or role that mark an element as page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|popup|modal|newsletter|subscribe|"
    r"nav\w*|menu|breadcrumbs?|pagination|pager|sidebar|widget|related|recommend\w*|sharing|social|comments?|"
    r"disqus|replies|footer|masthead|header|complementary|contentinfo|hidden)(?:$|[\s_-])"
    # Everyday words, which only count alone or before the name of a part.
    r"|(?:^|[\s_-])(?:notice|side|share|foot|search|login)(?:[_-](?:bar|box|buttons?|links?|form|panel|column|col|block|"
    r"icons?|tools|area|wrapper|container))?(?:$|\s)", re.I)
# An element that holds the headline of what it stands in.
HEADER = re.compile(r"(?:^|[\s_-])header(?:$|\s)", re.I)
# Marks of texts that are not the article's, however long they are.
FOREIGN = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|popup|modal|newsletter|subscribe|related|"
    r"recommend\w*|comments?|disqus|replies|hidden)(?:$|[\s_-])", re.I)
# Names of a page's layout, such as has-sidebar and comments-open.
LAYOUT = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled|on|off))(?!\S)", re.I)
SPACE = re.compile(r"\s+")
# A line that ends like a sentence, or is as long as one.
SENTENCE = re.compile(r"^.{40}|[.!?…。！？][\"'”’»)]*$")


@dataclass
class Cover:
    """An element that hides its text, unless it turns out to be a wrapper:
    the number of the one around it, whether it may be a wrapper, and whether
    it is known to hide nothing."""

    around: int
    may_wrap: bool
    lifted: bool = False


# Numbers of the covers for text in the open and for text that always is hidden.
OPEN, SHUT = 0, 1


@dataclass
class Element:
    tag: str
    section: int
    cover: int
    link: bool = False
    # The cover over headings in it: a header does not hide the headline.
    headline: int = 0


@dataclass
class Line:
    """A block of text, the section it stands in and the tags met in it.
    ``heading`` is the level of a heading, ``linked`` the characters in links."""

    section: int
    cover: int
    tags: int = 0
    heading: int = 0
    linked: int = 0
    parts: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return SPACE.sub(" ", "".join(self.parts)).strip()


class LineReader(HTMLParser):
    """Turns parser events into lines.  Broken markup never raises."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = [Element("", 0, OPEN)]
        self.depth: Counter[str] = Counter()
        self.covers = [Cover(OPEN, False, True), Cover(OPEN, False)]
        # Tag and enclosing section of each section, outer ones first.
        self.sections: list[tuple[str, int]] = [("", 0)]
        self.lines: list[Line] = []
        self._start_line()

    def _start_line(self) -> None:
        self.lines.append(Line(self.open[-1].section, self.open[-1].cover))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in SELF_CLOSING.get(self.open[-1].tag, ()):
            self.depth[self.open.pop().tag] -= 1
        names = dict(attrs)
        cover = self._cover(tag, names)
        if tag not in VOID:
            section = self.open[-1].section
            if tag in SECTIONS:
                self.sections.append((tag, section))
                section = len(self.sections) - 1
            headline = self.open[-1].headline if cover == self.open[-1].cover or _is_header(tag, names) else cover
            self.open.append(Element(tag, section, cover, tag == "a" or self.open[-1].link and tag not in BLOCKS, headline))
            self.depth[tag] += 1
        if tag in BLOCKS:
            self._start_line()
        elif tag == "br":
            self.lines[-1].parts.append(" ")
        elif cover != self.lines[-1].cover:
            self._start_line()
        self.lines[-1].tags += 1
        if tag in HEADINGS:
            self.lines[-1].heading = int(tag[1])

    def _cover(self, tag: str, names: dict[str, str | None]) -> int:
        """The innermost cover over an element that starts here."""
        if tag in HEADINGS and self._in_article():
            return self.open[-1].headline
        cover = self.open[-1].cover
        if cover == SHUT or tag in HIDDEN or "hidden" in names:
            return SHUT
        marks = " ".join(names.get(k) or "" for k in ("class", "id", "role"))
        marks = LAYOUT.sub("", marks) if marks.strip() else ""
        if tag in ("article", "main"):
            self._uncover(cover, tag == "main", marks)
        elif tag == "form" or marks and tag not in ("html", "body") and FURNITURE.search(marks):
            self.covers.append(Cover(cover, not FOREIGN.search(marks)))
            return len(self.covers) - 1
        return cover

    def _uncover(self, cover: int, is_main: bool, marks: str) -> None:
        """An article that stands in no other can be the page's own, whatever
        the elements around it are called; a main element always is."""
        if cover == OPEN or FOREIGN.search(marks) or self._in_article():
            return
        while cover != OPEN:
            self.covers[cover].may_wrap = True
            self.covers[cover].lifted |= is_main
            cover = self.covers[cover].around

    def _in_article(self) -> bool:
        return self.depth["article"] > 0 or self.depth["main"] > 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections, such as conditions for old browsers, are comments
        that end at the next ``>``."""
        end = self.rawdata.find(">", i)
        return end + 1 or -1

    def handle_endtag(self, tag: str) -> None:
        while self.depth[tag] > 0:
            ended = self.open.pop().tag
            self.depth[ended] -= 1
            if ended == tag:
                break
        self.lines[-1].tags += 1
        if tag in BLOCKS or self.open[-1].cover != self.lines[-1].cover:
            self._start_line()

    def handle_data(self, data: str) -> None:
        self.lines[-1].parts.append(data)
        if self.open[-1].link:
            self.lines[-1].linked += len(data.strip())


def _is_header(tag: str, names: dict[str, str | None]) -> bool:
    return tag == "header" or bool(HEADER.search(names.get("class") or ""))


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian mean of each value and its neighbours."""
    reach = int(3 * sigma)
    weights = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * sigma ** 2))
    padded = np.pad(ratios, reach)
    present = np.pad(np.ones(len(ratios)), reach)
    return np.convolve(padded, weights, "valid") / np.convolve(present, weights, "valid")


def threshold(values: np.ndarray) -> float:
    """The middle between the means of the low and the high cluster."""
    cut = float(values.mean())
    for _ in range(20):
        low, high = values[values <= cut], values[values > cut]
        if not len(low) or not len(high):
            break
        middle = (low.mean() + high.mean()) / 2
        if abs(middle - cut) < 1e-9:
            break
        cut = float(middle)
    return cut


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; character references
    are decoded and white space inside a block is one space.  Empty for NULL
    and for pages without text."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    lines = [(line, text) for line in reader.lines if (text := line.text)]
    if not lines:
        return ""
    hidden = hidden_covers(reader.covers, lines)
    sizes = np.array([0 if hidden[line.cover] else len(text) for line, text in lines], dtype=float)
    ratios = smoothed(sizes / np.array([max(1, line.tags) for line, _ in lines]))
    content = (ratios >= threshold(ratios)) & (sizes > 0)
    if not content.any():
        content = sizes > 0
    region, is_article = content_region(reader.sections, [line.section for line, _ in lines], sizes, content)
    kept = np.array([region[line.section] for line, _ in lines])
    if not is_article:
        kept |= content_span(lines, sizes, content)
    return "\n".join(text for (_, text), keep in zip(lines, kept & (sizes > 0)) if keep)


def hidden_covers(covers: list[Cover], lines: list[tuple[Line, str]]) -> list[bool]:
    """Whether each cover hides its text.  The one over the most text is taken
    for a wrapper and lifted as long as that is more than all text in the open;
    text in links does not count."""
    own = [0] * len(covers)
    for line, text in lines:
        own[line.cover] += max(0, len(text) - line.linked)
    total = own.copy()
    for number in range(len(covers) - 1, SHUT, -1):
        if covers[number].may_wrap and covers[number].around != OPEN:
            total[covers[number].around] += total[number]

    # What is lifted stands in lifted elements only.
    shown = sum(size for cover, size in zip(covers, own) if cover.lifted)
    for number in sorted(range(SHUT + 1, len(covers)), key=lambda n: -total[n]):
        cover = covers[number]
        if total[number] <= shown:
            break
        if cover.may_wrap and not cover.lifted and covers[cover.around].lifted:
            cover.lifted = True
            shown += own[number]
    return [not cover.lifted for cover in covers]


def content_region(sections: list[tuple[str, int]], places: list[int], sizes: np.ndarray,
                   content: np.ndarray) -> tuple[list[bool], bool]:
    """Which sections belong to the innermost one with most of the content,
    and whether that is an article or main element.  Such an element is
    preferred to those inside it, so that its own sections stay together."""
    total, whole = (np.bincount(places, weights, len(sections)) for weights in (sizes * content, sizes))
    for number in range(len(sections) - 1, 0, -1):
        total[sections[number][1]] += total[number]
        whole[sections[number][1]] += whole[number]
    enough = [n for n, weight in enumerate(total) if weight > 0.5 * total[0]] or [0]
    articles = [n for n in enough if sections[n][0] in ("article", "main")]
    for region in sorted(articles or enough, reverse=True):
        inside = [region == 0]
        for number, (_, around) in enumerate(sections[1:], 1):
            inside.append(number == region or inside[around])
        # Another article half as long belongs to the page's text as well.
        if not any(tag == "article" and not inside[n] and n not in enough and whole[n] > whole[region] / 2
                   for n, (tag, _) in enumerate(sections)):
            break
    return inside, bool(articles)


def content_span(lines: list[tuple[Line, str]], sizes: np.ndarray, content: np.ndarray) -> np.ndarray:
    """The lines from the headline to the last line of content, without those
    that are mostly links.  Sentences are content too: next to much longer
    ones they can fall below the threshold."""
    plain = (sizes > 0) & (np.array([line.linked for line, _ in lines]) <= sizes / 2)
    content = plain & (content | np.array([bool(SENTENCE.search(text)) for _, text in lines]))
    span = np.zeros(len(lines), dtype=bool)
    if content.any():
        first, last = np.nonzero(content)[0][[0, -1]]
        # The last of the highest headings before the text.
        headings = [(-lines[i][0].heading, i) for i in range(first) if plain[i] and lines[i][0].heading]
        span[max(headings)[1] if headings else first:last + 1] = True
    return span & plain


def main_text_column(html: Column) -> Column:
    """``main_text`` of each page, run by Arrow batches in the tasks."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extract(html)
