"""Tests for text and length normalization, allowlisting, and lexicon learning on held-out labels. Insults are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.toxicity import Lexicon, LexiconMatcher, learn_lexicon, score_toxicity
from tests.llm.corpus import assert_same_rows, frame, edge_case_documents, prose, stored

density = LexiconMatcher(
    Lexicon({"idiot": 1.0, "loser": 1.0, "trash": 1.0, "moron*": 1.0, "moronic": 0.5})
).density


@pytest.mark.parametrize(
    "word",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "1o$3r",
        "tr@$h",
        "@loser",
        "trash$$$",
        "moronic",
    ],
)
def test_obfuscated_term_counts_once(word):
    assert density(f"you {word}, you") == density("you idiot you") > 0


@pytest.mark.parametrize(
    "text", ["", "an idiotypic closer", "Take out the trash.", "a TRASH-can"]
)
def test_ignores_partial_words_and_allowlisted_phrases(text):
    assert density(text) == 0


def test_allowlisted_phrase_excludes_only_its_own_tokens():
    assert (
        density("trash trash can trash")
        == density("idiot idiot a b")
        == 2 * density("idiot a b c")
    )


def test_density_decreases_with_document_length():
    assert density("idiot " + prose(1, 5_000)) < density("idiot " + prose(1, 20)) / 50


def test_scoring_handles_edge_cases(spark):
    scores_df = score_toxicity(
        frame(spark, [*edge_case_documents(), (1, "Shut up, you stupid idiot.")])
    )
    flags_df = scores_df.select(
        "doc_id", F.col("score").between(0, 0.1), F.col("score").between(0.9, 1)
    )
    assert_same_rows(
        flags_df,
        [
            (1, False, True),
            *((doc_id, True, False) for doc_id, _ in edge_case_documents()),
        ],
    )
    assert score_toxicity(frame(spark, [])).isEmpty()


def test_learns_new_term_from_noisy_labels(spark, make):
    documents = [
        (i, prose(i, 40) + f" zorblat{'sy'[i % 2]}" * 2 * (i < 12)) for i in range(100)
    ] + edge_case_documents()
    labels = [(i, int(i < 12)) for i in range(100)] + [
        (0, 0),
        (None, 1),
        (900, 0),
        (901, None),
        (908, 0),
        (5_000, 1),
    ]
    docs_df = frame(spark, documents)
    labels_df = make.frame(labels, doc_id="bigint", toxic="int")
    unseen_df = frame(
        spark, [(1, prose(200, 40) + " Z0rblating zorblat"), (2, prose(200, 40))]
    )
    scores_df = score_toxicity(unseen_df, learn_lexicon(docs_df, labels_df))
    assert_same_rows(
        scores_df.select("doc_id", F.col("score") > 0.7), [(1, True), (2, False)]
    )
    assert (
        learn_lexicon(docs_df, labels_df.where("toxic = 0"))
        == learn_lexicon(docs_df.limit(0), labels_df)
        == Lexicon()
    )


def test_learned_stems_do_not_match_benign_words(spark, make):
    toxic_docs = [
        (i, f"{prose(i, 40)} plover{'aeiou'[i % 5]}x gardenhog") for i in range(20)
    ]
    benign_docs = [(i, f"{prose(i, 40)} plover") for i in range(20, 100)]
    labels_df = make.frame(
        [(i, int(i < 20)) for i in range(100)], doc_id="bigint", toxic="int"
    )
    learned_density = LexiconMatcher(
        learn_lexicon(frame(spark, toxic_docs + benign_docs), labels_df)
    ).density
    assert learned_density("ploverish") > 0 and learned_density("gardenhog") > 0
    assert learned_density("a plover in the garden of the gardener") == 0


def test_toxicity_query_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path
):
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium_dir).collect()
    }
    labels = stored(medium_dir, "labels", "doc_id", "toxic")
    outcomes = [
        (toxic, rows_by_id[doc_id].predicted)
        for doc_id, toxic in labels
        if rows_by_id[doc_id].held_out
    ]
    assert outcomes.count((1, 1)) >= 3 * outcomes.count((1, 0)) and outcomes.count(
        (0, 1)
    ) <= 0.02 * len(outcomes)

    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    flipped_labels_df = queries.read_table(spark, medium_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)), map(tuple, rows_by_id.values())
    )
