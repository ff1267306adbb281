"""Extract the main text of pages as their maximum-scoring subsequence (Pasternack and Roth, 2009).

A word's score is the probability that a word of its kind is content. A tag's penalty is ``TAG_COST`` times the
probability that a tag of its kind is not. Both are learned from labelled pages, separately inside and outside a page's
core region: its article element if it has one, otherwise the container with the most words.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from weirstone.llm.arrays import split_batches
from weirstone.llm.corpus import sanitise_text
from weirstone.llm.markup import CONTAINER_TAGS, PROSE_TAGS, Page, PageParser
from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

TAG_COST = 3.25
WORD_KINDS = ("word", "heading word", "link word")
ZONES = ("in article", "outside article", "in densest", "outside densest")
# Per-zone priors: P(content) for words and P(not content) for tags. PRIOR_WEIGHT is their pseudo-count.
PRIORS = {
    "word": (1.0, 0.01, 1.0, 0.2),
    "heading word": (1.0, 0.01, 1.0, 1.0),
    "link word": (0.5, 0.01, 0.05, 0.01),
    **dict.fromkeys([*PROSE_TAGS, "a", "br", "img", "inline"], (0.005, 0.1, 0.02, 0.1)),
    **dict.fromkeys([*CONTAINER_TAGS, "furniture"], (0.005, 0.9, 0.3, 0.9)),
}
PRIOR_WEIGHT = 50

Feature = tuple[str, str]


@dataclass(frozen=True)
class Weights:
    """A fixed-size table of word and tag scores, keyed by kind and zone."""

    scores: Mapping[Feature, float]

    @classmethod
    def from_counts(cls, counts: Mapping[Feature, tuple[int, int]]) -> "Weights":
        """Estimate smoothed weights from each feature's total count and its count within the main text."""
        scores = {}
        for kind, priors in PRIORS.items():
            for zone, prior in zip(ZONES, priors, strict=True):
                n_total, n_content = counts.get((kind, zone), (0, 0))
                scale, n_hits = (
                    (1, n_content)
                    if kind in WORD_KINDS
                    else (-TAG_COST, n_total - n_content)
                )
                scores[kind, zone] = (
                    scale * (n_hits + PRIOR_WEIGHT * prior) / (n_total + PRIOR_WEIGHT)
                )
        return cls(scores)

    def main_text(self, html: str) -> str:
        page = PageParser().read(html)
        item_zones = zip(page.items, _assign_zones(page, page.article), strict=True)
        region = find_best_region(
            sum(self.scores[kind, zone] * n for kind, n in item.counts.items())
            for item, zone in item_zones
        )
        return " ".join(
            item.text for item in page.items[region.start : region.stop] if item.text
        )


def find_best_region(scores: Iterable[float]) -> range:
    """Find the subarray with the largest positive sum (Kadane's algorithm). Ties go to the one that ends first."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        if (running_sum := running_sum + score) > best_sum:
            best_region = range(start, index + 1)
            best_sum = running_sum
    return best_region


def learn_weights(
    pages: DataFrame, label: str | None = None, sample_size: int = 10_000
) -> Weights:
    """Learn weights from feature counts in about ``sample_size`` pages, sampled by a hash of their ``html``.

    ``label`` names a column with each page's ground-truth main text, or null if unknown. If omitted, pages with an
    article element are labelled by that element. Such pages are counted twice, with and without the article zones.
    """
    label_text = col(label) if label else lit(None).cast("string")
    labelled = pages.dropna(subset=label) if label else pages
    labelled = labelled.select(
        sanitise_text("html").alias("html"), label_text.alias("known")
    )
    n_buckets = max(1, labelled.count() // sample_size)
    sample = labelled.filter(pmod(xxhash64("html"), lit(n_buckets)) == 0)
    partial_counts = sample.mapInArrow(
        _count_features, "kind string, zone string, seen bigint, content bigint"
    )
    totals = (
        partial_counts.groupBy("kind", "zone")
        .agg(F.sum("seen"), F.sum("content"))
        .collect()
    )
    return Weights.from_counts(
        {
            (kind, zone): (n_total, n_content)
            for kind, zone, n_total, n_content in totals
        }
    )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add or replace ``text`` with the blocks of the top-scoring region of ``html``, joined in order by single spaces.

    Character references are decoded and whitespace is collapsed. Scripts, styles, menus, adverts, forms, comments and
    similar boilerplate are excluded even within the region. Null, empty and content-free pages produce an empty
    string. Each page is parsed in full and independently, including duplicates, and no shuffle is needed.
    """

    @arrow_udf("string")
    def main_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (weights.main_text(html.as_py()) for html in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    return pages.withColumn("text", main_text(sanitise_text("html")))


def _assign_zones(page: Page, article: range | None) -> list[str]:
    core_region, (inside, outside) = (
        (page.densest, ZONES[2:]) if article is None else (article, ZONES[:2])
    )
    return [
        inside if index in core_region else outside for index in range(len(page.items))
    ]


def _find_labelled_region(page: Page, label_text: str) -> range:
    """Find the region whose blocks best match the ground-truth main text."""
    label_text = " ".join(label_text.split())
    return find_best_region(
        len(item.text) if item.text in label_text else -len(item.text)
        for item in page.items
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total_counts = Counter()
    content_counts = Counter()
    for batch in split_batches(batches, "html"):
        for html, label_text in zip(
            batch["html"].to_pylist(), batch["known"].to_pylist(), strict=True
        ):
            page = PageParser().read(html)
            if (
                region := (
                    page.article
                    if label_text is None
                    else _find_labelled_region(page, label_text)
                )
            ) is None:
                continue
            for article in {page.article, None}:
                for index, (item, zone) in enumerate(
                    zip(page.items, _assign_zones(page, article), strict=True)
                ):
                    for kind, count in item.counts.items():
                        total_counts[kind, zone] += count
                        content_counts[kind, zone] += count * (index in region)
    if total_counts:
        columns = zip(
            *[
                (*feature, count, content_counts[feature])
                for feature, count in total_counts.items()
            ],
            strict=True,
        )
        yield pa.record_batch(
            [*map(pa.array, columns)], ["kind", "zone", "seen", "content"]
        )
