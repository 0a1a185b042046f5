"""Detect and redact PII using native Spark expressions, without a shuffle.

Strict-format matches that pass validation are always reported. Loose generators produce additional candidate spans,
which may overlap. Boosted trees score each candidate on its format and context, logistic regression calibrates the
score, and a threshold per PII type filters the results. The fitted trees are compiled to a single SQL expression, so
no Python runs on the documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.expressions import (
    index_range,
    let,
    prefix_scan,
    unpack_struct,
    text_or_empty,
    with_struct_fields,
)
from footfall.llm.fitting import (
    TreeNode,
    fit_boosted_trees,
    fit_logistic,
    sigmoid,
    predict_tree,
)
from footfall.llm.pii_candidates import (
    STRICT_GENERATORS,
    PII_TYPES,
    LOOSE_GENERATORS,
    extract_features,
    is_valid,
    generate_candidates,
)

_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """Candidate span classifier: boosted trees, logistic calibration parameters and a threshold per PII type."""

    trees: Sequence[TreeNode | float]
    intercept: float
    slope: float
    thresholds: Mapping[str, float]

    def chance(self, match: Column) -> Column:
        margin = let(
            extract_features(match),
            lambda features: _sum_columns(
                [_tree_to_column(tree, features) for tree in self.trees]
            ),
        )
        return 1 / (1 + F.exp(-self.intercept - self.slope * margin))

    def threshold(self, pii_type: Column) -> Column:
        return F.map_from_arrays(
            F.lit(list(self.thresholds)), F.lit(list(self.thresholds.values()))
        )[pii_type]


def _tree_to_column(tree: TreeNode | float, features: Column) -> Column | float:
    if not isinstance(tree, TreeNode):
        return tree
    return F.when(
        features[tree.feature], _tree_to_column(tree.if_set, features)
    ).otherwise(_tree_to_column(tree.otherwise, features))


def _sum_columns(values: Sequence[Column | float]) -> Column:
    return F.aggregate(F.array(*map(F.lit, values)), F.lit(0.0), lambda acc, x: acc + x)


def fit_span_model(
    examples: DataFrame, min_precision: float = 0.97, max_candidates: int = 50_000
) -> SpanModel:
    """Fit a model on ``text`` and its annotated ``spans``, an array of (``kind``, ``start``, ``stop``) structs.

    A candidate is labelled positive if it covers an annotated span of the same type; null ``spans`` are treated as
    empty. At most ``max_candidates`` are sampled by text hash. Two thirds are used to train the trees. The rest are
    held out to calibrate the scores and set each type's threshold to the lowest probability, starting at 0.5, that
    achieves ``min_precision``. A type that cannot achieve it is never selected.
    """
    candidates_df = examples.select(
        "spans",
        F.xxhash64(text_or_empty()).alias("draw"),
        F.explode_outer(generate_candidates(text_or_empty(), LOOSE_GENERATORS)).alias(
            "match"
        ),
    )
    match = F.col("match")

    def is_covered(span: Column) -> Column:
        return (
            (span["kind"] == match["kind"])
            & (match["start"] <= span["start"])
            & (span["stop"] <= match["stop"])
        )

    label = F.coalesce(F.exists("spans", is_covered), F.lit(False))
    sample_df = (
        candidates_df.where(match.isNotNull())
        .orderBy("draw", "match")
        .limit(max_candidates)
    )
    rows = sample_df.select(
        "match.kind", extract_features(match), label, F.pmod("draw", 3) == 0
    ).collect()
    if len({row[3] for row in rows}) < 2:
        raise ValueError("The examples hold too few candidates to learn from.")
    pii_types, features, labels, is_held_out = map(np.array, zip(*rows))

    trees = fit_boosted_trees(features[~is_held_out], labels[~is_held_out])
    pii_types, labels = pii_types[is_held_out], labels[is_held_out]
    margins = sum(predict_tree(tree, features[is_held_out]) for tree in trees)
    intercept, slope = fit_logistic(margins, labels)
    probs = sigmoid(intercept + slope * margins)
    thresholds = {
        pii_type: _select_threshold(
            probs[pii_types == pii_type], labels[pii_types == pii_type], min_precision
        )
        for pii_type in PII_TYPES
    }
    return SpanModel(trees, intercept, slope, thresholds)


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probs >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return _UNREACHABLE_THRESHOLD


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``pii_spans`` column to ``docs``, replacing any existing column of that name.

    Each span has half-open ``start`` and ``stop`` code-point offsets, a PII type (``kind``), a probability
    (``chance``) and a strict-format flag (``certain``). Spans are sorted by start, then in ``PII_TYPES`` order. They
    may overlap, but a loose candidate fully contained in another span is dropped. Null or empty text has no spans,
    and each row is processed independently.
    """
    return with_struct_fields(
        docs, F.struct(_detect_spans(text_or_empty(), model).alias("pii_spans"))
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, leaving other columns unchanged.

    Overlapping spans are merged into one placeholder with the type of the first. Null text stays null.
    """
    text = F.col("text").cast("string")

    def redact_spans(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _replace(text, spans)).otherwise(text)

    redacted_df = with_struct_fields(
        docs,
        F.struct(
            let(_detect_spans(text_or_empty(), model), redact_spans).alias("text")
        ),
    )
    return redacted_df.select(F.struct("*").alias("row")).select(
        unpack_struct("row", docs.columns)
    )


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def to_sortable_span(match: Column, prob: Column, is_strict: bool) -> Column:
        """Build a span struct that sorts after every span containing it."""
        return F.struct(
            match["start"].alias("start"),
            (-match["stop"]).alias("minus_stop"),
            F.lit(not is_strict).alias("proposed"),
            (1 - prob).alias("doubt"),
            match["kind"].alias("kind"),
        )

    def drop_nested_candidates(spans: Column) -> Column:
        def filter_spans(max_stops: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: ~span["proposed"]
                | (i == 0)
                | (max_stops[i] > F.get(max_stops, i - 1)),
            )

        return let(
            prefix_scan(
                F.transform(spans, lambda span: -span["minus_stop"]), F.greatest
            ),
            filter_spans,
        )

    def to_sortable_output(span: Column) -> Column:
        output_span = F.struct(
            span["start"].alias("start"),
            (-span["minus_stop"]).alias("stop"),
            span["kind"].alias("kind"),
            (1 - span["doubt"]).alias("chance"),
            (~span["proposed"]).alias("certain"),
        )
        type_rank = F.array_position(F.lit(list(PII_TYPES)), span["kind"])
        return F.struct(
            span["start"].alias("start"),
            type_rank.alias("rank"),
            output_span.alias("span"),
        )

    strict_spans = F.transform(
        F.filter(generate_candidates(text, STRICT_GENERATORS), is_valid),
        lambda match: to_sortable_span(match, F.lit(1.0), True),
    )
    scored_spans = F.transform(
        generate_candidates(text, LOOSE_GENERATORS),
        lambda match: to_sortable_span(match, model.chance(match), False),
    )
    selected_spans = F.filter(
        scored_spans, lambda span: 1 - span["doubt"] >= model.threshold(span["kind"])
    )
    pruned_spans = let(
        F.sort_array(F.concat(strict_spans, selected_spans)), drop_nested_candidates
    )
    return F.sort_array(F.transform(pruned_spans, to_sortable_output))["span"]


def _replace(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Uses a character array because each substring call scans from the start."""

    def rebuild_text(chars: Column, max_stops: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            return F.array_join(
                F.transform(index_range(start, stop), lambda i: chars[i]), ""
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_stop = F.coalesce(F.get(max_stops, i - 1), F.lit(0))
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_stop,
                F.concat(slice_text(prev_stop, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            slice_text(F.array_max(max_stops), F.size(chars)),
        )

    running_max_stops = prefix_scan(spans["stop"], F.greatest)
    return let(
        F.split(text, ""),
        lambda chars: let(
            running_max_stops, lambda max_stops: rebuild_text(chars, max_stops)
        ),
    )
