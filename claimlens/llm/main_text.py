"""Main text of web pages: markup roles, and the difference to the nearest page of the same host.

Pages of one host share their frame. Each page is read into blocks of text, paired
with the page beside it in the host's URL order, and both are aligned by their
longest common subsequence of lines. Shared lines belong to the frame. Markup
settles what it can: the inside of an article stays, menus and footers go.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from itertools import chain, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, ARTICLE = 0, 1  # what the markup says about a line; lines of the frame are never kept
AROUND = 4  # different pages on each side that are asked about a page's frame
BATCH_PAGES = 1_000  # pages returned at a time

#: Elements whose content isn't shown as text.
UNSEEN = "script style template noscript title textarea iframe svg math object select".split()
#: Elements that hold a page's frame, or forms.
FRAME = "nav header footer aside form menu dialog button head".split()
#: Elements that start a block of text of their own.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot "
    "thead tr ul".split()
)
#: Elements that have no end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Words in a class, an id or a role that mark parts of the frame, adverts and reader comments.
FRAME_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice popup promo promoted related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe widget".split()
)

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)", re.S)
TAG_REST = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
UNSEEN_END = {tag: re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I) for tag in UNSEEN}


def is_frame(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element belongs to the frame; an article's own <header> holds its title."""
    if tag in FRAME and not (tag == "header" and in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    words = {w for found in NAMES.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(found).lower())}
    return bool(words & FRAME_NAMES)


def blocks(html: str) -> list[tuple[int, str]]:
    """(what the markup says, text) for each block outside the frame, in page order.

    Unclosed elements end with their parent; an article that starts inside an
    unclosed part of the frame ends that part. A tag that the page never ends takes the
    rest of the page; after a quote without its partner, tags end at the next `>`. No
    part is scanned twice, so broken pages take no longer than others.
    """
    found: list[tuple[int, str]] = []
    text: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # (tag, in the frame, in an article)
    opened: Counter[str] = Counter()  # how often each tag is on the stack
    frame = article = False
    quotes = True

    def close_block() -> None:
        line = " ".join(unescape("".join(text)).split())
        text.clear()
        if line:
            found.append((ARTICLE if article else OPEN, line))

    at, size = 0, len(html)
    while at < size:
        match = TOKEN.search(html, at)
        if not frame:
            text.append(html[at : match.start() if match else size])
        if not match:
            break
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        rest = TAG_REST.match(html, at) if quotes else None
        quotes = rest is not None
        end = rest.end() if rest else html.find(">", at) + 1
        if not end:
            break
        attributes, at = html[at : end - 1], end
        if tag in UNSEEN_END and not closing:
            end = UNSEEN_END[tag].search(html, at)
            at = end.end() if end else size
            continue
        if tag in BLOCKS:
            close_block()
        elif tag in ("br", "td", "th", "img", "option") and not frame:
            text.append(" ")
        if tag in VOID:
            continue
        if closing:
            if opened[tag]:
                place = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag)
                if frame != stack[place][1]:
                    close_block()
                _, frame, article = stack[place]
                opened.subtract(name for name, _, _ in stack[place:])
                del stack[place:]
        elif tag in BLOCKS or tag in FRAME or attributes:
            starts_article = tag in ("article", "main")
            if starts_article and frame and not article:
                frame = False
            inside = is_frame(tag, attributes, article)
            if inside and not frame:
                close_block()
            stack.append((tag, frame, article))
            opened[tag] += 1
            frame, article = frame or inside, article or starts_article
    close_block()
    return found


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in `a` of a longest common subsequence with `b`."""
    first = 0
    while first < min(len(a), len(b)) and a[first] == b[first]:
        first += 1
    last = 0
    while last < min(len(a), len(b)) - first and a[-1 - last] == b[-1 - last]:
        last += 1
    shared = {*range(first), *range(len(a) - last, len(a))}
    places: dict[str, list[int]] = {}
    for j in range(len(b) - last - 1, first - 1, -1):
        places.setdefault(b[j], []).append(j)
    # ends[n]: smallest place in b where a common subsequence of n + 1 lines ends
    ends: list[int] = []
    steps: list[tuple[int, tuple | None]] = []
    for i in range(first, len(a) - last):
        for j in places.get(a[i], ()):
            n = bisect_left(ends, j)
            step = (i, steps[n - 1] if n else None)
            if n == len(ends):
                ends.append(j)
                steps.append(step)
            else:
                ends[n], steps[n] = j, step
    step = steps[-1] if steps else None
    while step:
        shared.add(step[0])
        step = step[1]
    return shared


def without_frame(page: tuple[list[int], list[str]], beside: list[list[str]], copy_share: float) -> str:
    """The page's lines less those of the frame; lines of an article stay.

    The frame is what the page shares with the nearest page that isn't a copy of it.
    If that is more than `copy_share` of the page's characters, the other may be an
    edited copy, or a short text in the same large frame. Then the frame is what more
    than half of the pages `beside` share; a single one can't tell, and all lines stay.
    """
    says, lines = page
    others = [x for x in beside if x != lines] if OPEN in says else []
    shared = shared_lines(lines, others[0]) if others else set()
    if sum(len(lines[i]) for i in shared) > copy_share * sum(map(len, lines)):
        votes = Counter(i for other in others for i in shared_lines(lines, other))
        shared = {i for i, n in votes.items() if 2 * n > len(others)} if len(others) > 1 else set()
    return "\n".join(x for i, (s, x) in enumerate(zip(says, lines)) if s == ARTICLE or i not in shared)


def extract_main_text(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", copy_share: float = 0.8
) -> DataFrame:
    """key, url, text and n_chars (code points) for every page, repeated rows included.

    Pages are range-partitioned by host and path, so a host of any size spreads over
    many tasks, and each page meets the page before it in that order (the one after
    it if there is none on its host), or several around it if that may be a copy.
    Copies in a row count as one page. A page without another one of its host in its
    task keeps every line outside the frame's markup. Null and empty pages give an empty
    text. White space in a block becomes one space; blocks are joined by a newline.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [blocks(x.as_py() or "") for x in batch.column(4)]
            says = pa.array([[s for s, _ in p] for p in parsed], pa.list_(pa.int32()))
            lines = pa.array([[x for _, x in p] for p in parsed], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], says, lines], ["id", "url", "host", "path", "says", "lines"])

    def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_runs() -> Iterator[tuple]:
            """(host, says, lines, [(id, url), ...]) of the pages in a row that are equal."""
            run = None
            for batch in batches:
                for id_, url_, *page in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "host", "says", "lines"))):
                    if run and page == run[:3]:
                        run[3].append((id_, url_))
                    else:
                        if run:
                            yield run
                        run = [*page, [(id_, url_)]]
            if run:
                yield run

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            ids, urls, texts = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())], ["id", "url", "text"]
            )

        done: list[tuple] = []
        before, ahead = deque(maxlen=AROUND), deque()  # nearest first
        for run in chain(read_runs(), repeat(None, AROUND)):
            ahead.append(run)
            if len(ahead) <= AROUND:
                continue
            page = ahead.popleft()
            if page:
                host, says, lines, rows = page
                text = without_frame((says, lines), [x[2] for x in (*before, *ahead) if x and x[0] == host], copy_share)
                before.appendleft(page)
                for id_, url_ in rows:
                    done.append((id_, url_, text))
                    if len(done) == BATCH_PAGES:
                        yield packed(done)
                        done = []
        if done:
            yield packed(done)

    address = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?//([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?//[^/?#]*)?([^?#]*)", 1)
    rows = pages.select(
        F.col(key).cast("long").alias("id"),
        F.col(url).cast("string").alias("url"),
        F.lower(address).alias("host"),
        path.alias("path"),
        F.col(html).cast("string").alias("html"),
    )
    order = ["host", "path", "url", "id"]
    return (
        rows.mapInArrow(read, "id long, url string, host string, path string, says array<int>, lines array<string>")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(difference, "id long, url string, text string")
        .select(F.col("id").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
    )
