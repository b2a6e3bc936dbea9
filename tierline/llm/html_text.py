"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a tag path from the root and contain long, punctuated text. Boilerplate such
as menus has other paths and little text or punctuation. Pages are processed independently, with no shuffle.
"""

from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tierline.llm.batches import apply_text_udf
from tierline.llm.html_blocks import (
    ADVERT_NAMES,
    HEADINGS,
    TextBlock,
    PathStep,
    parse_page,
)

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "disclaimer discussion foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply respond share side sidebar social subscribe toolbar topbar "
    "widget".split()
)
# Words that only describe an element's layout or position. The preceding word identifies its purpose.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content form inner item items left links list outer "
    "posts right section signup slot stories text thread top wrap wrapper".split()
)
# Ambiguous ids, used for article sections as often as for boilerplate.
_SECTION_IDS = frozenset(
    ("#", word)
    for word in "consent cookies copyright discussion navigation social".split()
)
# Weights for a name that identifies an element as boilerplate, and for one that only contains a boilerplate word.
_NAMED, _HINTED = 0.2, 0.5
# Words that identify a list of links as an article's citations.
_CITATION_NAMES = frozenset(
    "bibliography citations footnotes notes references sources".split()
)
_PUNCTUATION = ".,;:!?。，"
# Weights outside the page's marked article region: for a sequence of paragraphs, and for anything else.
_RUN_OUTSIDE, _OTHER_OUTSIDE = 0.4, 0.05


@dataclass(frozen=True)
class ExtractionConfig:
    """Extraction settings. A path is content if its smoothed score is at least `threshold` times the page's best.

    Smoothing propagates a path's score to the other paths in the same container, multiplied by `decay` for
    each named element on the way down. This retains an article's headings, lists and quotes.
    """

    threshold: float = 0.5
    decay: float = 0.9


def extract_main_text(
    pages: DataFrame, settings: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from `html`, with one row per input row.

    Null or duplicate ids and URLs pass through unchanged. Character references are decoded, whitespace
    within a block collapses to one space, and blocks are joined by line feeds in page order. A null page,
    or one without content, yields empty text. Paths with equal scores are kept or dropped together. Other
    columns are ignored, and empty input yields no rows. Each page is parsed in full, in time and memory
    proportional to its length.
    """
    text = apply_text_udf(
        partial(_extract_text_batch, settings=settings), "string", "html"
    )
    return pages.select("page_id", "url", text.alias("text"))


def extract_page_text(
    html: str, settings: ExtractionConfig = ExtractionConfig()
) -> str:
    """Return the main content of one page, including the headings that directly precede it."""
    paths, blocks = parse_page(html)
    totals = [_PathTotals() for _ in paths]
    for block in blocks:
        totals[block.path].add(block, is_title=paths[block.path].tag == "h1")
    nested_articles = _find_nested_articles(paths)
    ratios = [total.fused_ratio() for total in totals]
    weights = _compute_markup_weights(paths, totals, nested_articles)
    smoothed = _smooth_scores(
        paths,
        [ratio * weight for ratio, weight in zip(ratios, weights)],
        nested_articles,
        settings.decay,
    )
    scores = [
        score if ratio * weight else 0.0
        for score, ratio, weight in zip(smoothed, ratios, weights)
    ]
    cutoff = settings.threshold * max(scores)
    content = []
    keep_heading = False
    body_start = next(
        (
            i
            for i, (path, *_) in enumerate(blocks)
            if scores[path] >= cutoff and totals[path].punctuation
        ),
        0,
    )
    citation_paths = {
        path
        for path in _find_citation_paths(paths)
        if weights[path] and smoothed[path] >= cutoff > 0
    }
    for i, block in reversed(list(enumerate(blocks))):
        tag = paths[block.path].tag
        score = (
            smoothed[block.path]
            if block.path in citation_paths and (i > body_start or tag in HEADINGS)
            else scores[block.path]
        )
        if score and (
            keep_heading := score >= cutoff or keep_heading and tag in HEADINGS
        ):
            content.append(block.text)
            keep_heading = tag != "h1"
    return "\n".join(reversed(content))


def _extract_text_batch(pages: list[str], settings: ExtractionConfig) -> pa.Array:
    return pa.array([extract_page_text(html, settings) for html in pages], pa.string())


@dataclass
class _PathTotals:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    containers: set[int] = field(default_factory=set)

    def add(self, block: TextBlock, is_title: bool) -> None:
        link_chars = 0 if is_title else block.link_chars
        self.blocks += 1
        self.chars += len(block.text) - link_chars
        self.link_chars += link_chars
        self.punctuation += sum(map(block.text.count, _PUNCTUATION))
        self.containers.add(block.container)

    def fused_ratio(self) -> float:
        """Return the geometric mean of non-link text and punctuation, normalized by block and container counts.

        This penalizes teaser and comment lists, which are long but span many containers. Link lists score 0.
        """
        if 2 * self.chars <= self.link_chars:
            return 0.0
        return (
            self.chars * (self.punctuation + 1) / (self.blocks * len(self.containers))
        ) ** 0.5

    def weight_outside(self) -> float:
        return (
            _RUN_OUTSIDE if self.blocks >= 3 * len(self.containers) else _OTHER_OUTSIDE
        )


def _find_nested_articles(paths: list[PathStep]) -> set[int]:
    """Return the paths in untitled articles nested in another article, the HTML convention for comments and teasers."""
    articles = {path for path, step in enumerate(paths) if step.tag == "article"}
    article_paths = _collect_subtrees(paths, articles)
    return _collect_subtrees(
        paths,
        {
            path
            for path in articles
            if paths[path].parent in article_paths and not paths[path].has_title
        },
    )


def _compute_markup_weights(
    paths: list[PathStep], totals: list[_PathTotals], nested_articles: set[int]
) -> list[float]:
    """Weight each path by its markup, penalizing paths outside the article or under a boilerplate name.

    A first pass picks the best path under these weights. Boilerplate names on that path and its ancestors are
    then ignored, and other elements with such names get weight 0 unless they are content sections. The
    heading of a container left without prose also gets weight 0.
    """

    def count_subtree_prose(excluded: set[int]) -> list[int]:
        prose_mask = (
            step.tag not in HEADINGS and path not in excluded
            for path, step in enumerate(paths)
        )
        return _subtree_sums(
            paths,
            [total.chars * is_prose for total, is_prose in zip(totals, prose_mask)],
        )

    def compute_weights(
        ignored: set[int], suspected: set[int], name_weights: dict[int, float]
    ) -> list[float]:
        article_paths = (
            _find_article_paths(paths, count_subtree_prose(suspected)) - nested_articles
        )
        weights = [1.0] * len(paths)
        for path, step in enumerate(paths):
            weights[path] = (
                0.0
                if path in ignored
                else weights[step.parent] * name_weights.get(path, 1.0)
            )
        return [
            weight * (path in article_paths or totals[path].weight_outside())
            for path, weight in enumerate(weights)
        ]

    prose_chars = count_subtree_prose(set())
    heading_counts = _subtree_sums(paths, [step.tag in HEADINGS for step in paths])
    tagged, named = _find_boilerplate_markers(paths, prose_chars, heading_counts)
    tagged |= {
        path
        for path, weight in named.items()
        if weight == _NAMED and not heading_counts[path]
    }
    initial_weights = compute_weights(
        _collect_subtrees(paths, tagged),
        _collect_subtrees(paths, tagged | named.keys()),
        named,
    )
    ancestor = max(
        range(len(paths)),
        key=lambda path: totals[path].fused_ratio() * initial_weights[path],
    )
    while ancestor:
        named.pop(ancestor, None)
        ancestor = paths[ancestor].parent

    sections = {
        path: _HINTED
        for path in _find_content_sections(paths, totals, prose_chars, heading_counts)
        if named.get(path) == _HINTED
    }
    boilerplate = _collect_subtrees(paths, tagged | named.keys() - sections.keys())
    content_chars = count_subtree_prose(boilerplate | nested_articles)
    empty_containers = {
        path
        for path, step in enumerate(paths)
        if prose_chars[path] and not (content_chars[path] or step.has_title)
    }
    empty_containers -= nested_articles | _find_article_headers(paths)
    orphan_headings = {
        path
        for path, step in enumerate(paths)
        if step.tag in HEADINGS and step.parent in empty_containers
    }
    return compute_weights(boilerplate | orphan_headings, boilerplate, sections)


def _find_boilerplate_markers(
    paths: list[PathStep], prose_chars: list[int], heading_counts: list[int]
) -> tuple[set[int], dict[int, float]]:
    """Return the elements marked as boilerplate by tag, and the weights of those marked by name.

    Headings in an article's own header are kept. A marker that encloses the main element, or the page's
    title and most of its prose, is treated as a layout wrapper and ignored.
    """
    main_counts = _subtree_sums(paths, [step.tag == "main" for step in paths])
    article_headers = _find_article_headers(paths)
    tagged = {path for path in article_headers if not heading_counts[path]}
    named = {}
    for path, step in enumerate(paths):
        is_page_wrapper = (
            step.has_title
            and 2 * prose_chars[path] > prose_chars[0]
            and not _is_header(step)
        )
        is_article_header = path in article_headers and _is_header(step)
        if (
            is_page_wrapper
            or main_counts[path]
            or is_article_header
            or step.tag in ("html", "body")
        ):
            continue
        if step.tag in _BOILERPLATE_TAGS:
            tagged.add(path)
        elif (
            weight := min(map(_name_weight, step.names), default=1.0)
        ) < 1 and not _is_table_header(step):
            named[path] = weight
    return tagged, named


def _name_weight(name: tuple[str, ...]) -> float:
    """Weight a name by its last non-layout word: "site-footer" is a footer, but "side-effects" is not a sidebar."""
    if _BOILERPLATE_NAMES.isdisjoint(name):
        return 1.0
    subject = [word for word in name if word not in _LAYOUT_WORDS][-1]
    return (
        _NAMED
        if subject in _BOILERPLATE_NAMES and name not in _SECTION_IDS
        else _HINTED
    )


def _is_table_header(step: PathStep) -> bool:
    return step.tag in ("tr", "th", "td") and any(
        "header" in name for name in step.names
    )


def _is_header(step: PathStep) -> bool:
    return (
        step.tag == "header"
        or step.tag == "div"
        and any("header" in name for name in step.names)
    )


def _find_article_headers(paths: list[PathStep]) -> set[int]:
    """Return the paths in the header of an article or of one of its sections."""
    section_paths = _collect_subtrees(
        paths,
        {
            path
            for path, step in enumerate(paths)
            if step.tag in ("article", "main", "section")
        },
    )
    return _collect_subtrees(
        paths, {path for path in section_paths if _is_header(paths[path])}
    )


def _find_content_sections(
    paths: list[PathStep],
    totals: list[_PathTotals],
    prose_chars: list[int],
    heading_counts: list[int],
) -> set[int]:
    """Return sections and elements with headings whose prose is mostly their own, not in nested containers like comments."""
    own_chars = [
        total.chars * (step.tag not in HEADINGS) for total, step in zip(totals, paths)
    ]
    for path in range(len(paths) - 1, 0, -1):
        own_chars[paths[path].parent] += own_chars[path] * (
            paths[path].tag not in ("article", "div", "ol")
        )
    section_mask = (
        step.tag == "section" or count for step, count in zip(paths, heading_counts)
    )
    return {
        path
        for path, is_section in enumerate(section_mask)
        if is_section and 2 * own_chars[path] >= prose_chars[path]
    }


def _find_citation_paths(paths: list[PathStep]) -> set[int]:
    """Return the paths where link-only text may be content, excluding top-level lists and those with non-citation names."""

    def is_non_citation_list(step: PathStep) -> bool:
        has_other_name = bool(step.names) and all(
            map(_CITATION_NAMES.isdisjoint, step.names)
        )
        return step.tag in ("ul", "ol", "p") and (
            has_other_name or paths[step.parent].tag in ("", "html", "body")
        )

    excluded = _collect_subtrees(
        paths, {path for path, step in enumerate(paths) if is_non_citation_list(step)}
    )
    return {
        path
        for path, step in enumerate(paths)
        if step.tag in HEADINGS or step.tag in ("li", "p")
    } - excluded


def _find_article_paths(paths: list[PathStep], prose_chars: list[int]) -> set[int]:
    """Return the paths in the most clearly marked article region that has prose, or all paths if none is marked."""
    articles = {
        path
        for path, step in enumerate(paths)
        if step.tag == "article" and prose_chars[path]
    }
    mains = {
        path
        for path, step in enumerate(paths)
        if step.tag == "main" and prose_chars[path]
    }
    title_parents = {
        step.parent
        for step in paths
        if step.tag == "h1" and 20 * prose_chars[step.parent] > prose_chars[0]
    }
    return _collect_subtrees(
        paths,
        {path for path in articles if paths[path].has_title}
        or title_parents
        or articles
        or mains
        or {0},
    )


def _smooth_scores(
    paths: list[PathStep], scores: list[float], nested_articles: set[int], decay: float
) -> list[float]:
    """Propagate each container's best score to its descendants.

    A container uses the best score of its own text and paragraphs, while an article uses that of its whole
    subtree. Scores do not decay within an article, and `nested_articles` inherit nothing from outside.
    """
    smoothed, subtree_max = list(scores), list(scores)
    article_descendants = _collect_subtrees(
        paths,
        {
            path
            for path, step in enumerate(paths)
            if paths[step.parent].tag == "article"
        },
    )
    for path in range(len(paths) - 1, 0, -1):
        parent = paths[path].parent
        subtree_max[parent] = max(subtree_max[parent], subtree_max[path])
        is_subsection = (
            paths[path].tag in ("section", "blockquote", "ol", "ul")
            and not paths[path].has_title
        )
        is_transparent = is_subsection or paths[parent].tag == "article"
        is_paragraph = paths[path].tag not in ("article", "div", "main", "td")
        smoothed[parent] = max(
            smoothed[parent],
            subtree_max[path] if is_transparent else scores[path] * is_paragraph,
        )
    for path, step in enumerate(paths):
        if path not in nested_articles or step.parent in nested_articles:
            smoothed[path] = max(
                smoothed[path],
                smoothed[step.parent]
                * (decay if step.names and path not in article_descendants else 1),
            )
    return smoothed


def _collect_subtrees(paths: list[PathStep], roots: set[int]) -> set[int]:
    subtree_paths = set(roots)
    for path, step in enumerate(paths):
        if step.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _subtree_sums(paths: list[PathStep], values: list[int]) -> list[int]:
    sums = list(values)
    for path in range(len(paths) - 1, 0, -1):
        sums[paths[path].parent] += sums[path]
    return sums
