import numpy as np
import pytest

from reelmill.llm.quality import (
    QualityModel,
    dual_coordinate_descent,
    fit_quality_model,
    filter_high_quality_documents,
)
from reelmill.llm.queries import quality_scores
from tests.llm.support import (
    TextGenerator,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import as_multiset, read_rows

EXAMPLE_SCHEMA = "text string, quality int"


def make_examples(seed, count):
    """Generate (text, quality) rows of synthetic prose, with every fifth row deliberately garbled."""
    generator = TextGenerator(seed)
    return [
        (
            (generator.prose(generator.randint(1, 20)), 1)
            if i % 5
            else (generator.junk(), 0)
        )
        for i in range(count)
    ]


def scores(spark, model, texts):
    docs = table(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in docs.select(model.score(spark, "text")).collect()]


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 6))
    labels = np.sign(features[:, 0] - features[:, 1] + 0.5 + rng.normal(size=200))
    weights, bias = dual_coordinate_descent(
        [(np.arange(6), row) for row in features], labels, 6, cost=0.5
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.5
            * np.maximum(1 - labels * (features @ params[:-1] + params[-1]), 0).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) < objective(solution + step) + 0.02
        for step in 0.05 * rng.normal(size=(500, 7))
    )


def test_classifies_unseen_texts_after_training_on_small_sample(spark):
    edge_cases = [(None, 1), ("", None), ("unknown label", 7)]
    model = fit_quality_model(
        with_conflicting_columns(
            table(spark, EXAMPLE_SCHEMA, make_examples(2, 300) + edge_cases)
        ),
        sample_rows=100,
    )
    unseen = make_examples(3, 200)
    docs = with_conflicting_columns(table(spark, EXAMPLE_SCHEMA, unseen + unseen[:5]))
    assert as_multiset(filter_high_quality_documents(docs, model)) == as_multiset(
        docs.filter("quality = 1")
    )

    long_text = TextGenerator(4).prose(30_000)
    null_score, empty_score, clean_score, noisy_score = scores(
        spark, model, [None, "", long_text, f"{long_text} {TextGenerator(4).junk()}"]
    )
    assert 0 <= null_score == empty_score <= 1
    assert clean_score > max(noisy_score, 0.5)


def test_save_and_load_preserves_scores(spark, tmp_path):
    model = fit_quality_model(table(spark, EXAMPLE_SCHEMA, make_examples(5, 50)))
    model.save(spark, str(tmp_path / "model"))
    texts = [text for text, _ in make_examples(6, 10)] + [None]
    assert scores(
        spark, QualityModel.load(spark, str(tmp_path / "model")), texts
    ) == scores(spark, model, texts)


@pytest.mark.parametrize(
    ("rows", "side"), [([], 0), ([("fine", 1)], 1), ([("poor", 0)] * 3, -1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, rows, side):
    model = fit_quality_model(table(spark, EXAMPLE_SCHEMA, rows))
    assert {
        np.sign(score - 0.5)
        for score in scores(spark, model, ["fine", "poor", "new", None])
    } == {side}


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    scored = {row.doc_id: row for row in quality_scores(spark, data_dir).collect()}
    labels = read_rows(data_dir, "labels")
    held_out = [label for label in labels if scored[label["doc_id"]].held_out]
    for quality in (0, 1):
        is_correct = [
            scored[label["doc_id"]].predicted == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.95

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    documents = [
        row | {"lang": None, "source": None} for row in read_rows(data_dir, "documents")
    ]
    flipped_labels_dir = write_corpus(tmp_path, documents=documents, labels=labels)
    assert as_multiset(quality_scores(spark, flipped_labels_dir)) == as_multiset(
        scored.values()
    )
