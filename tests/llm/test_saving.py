"""Tests that models produce identical results after a save/load round trip."""

import pytest
from pyspark.errors import AnalysisException

from lendcart.llm.html.boosting import BoostingConfig
from lendcart.llm.html.extraction import (
    generate_synthetic_pages,
    extract_main_text,
    fit_extractor,
)
from lendcart.llm.language_model import fit_language_model, score_texts
from lendcart.llm.markov import (
    RandomnessModel,
    fit_randomness_model,
    generate_labelled_strings,
)
from lendcart.llm.saving import load_model, save_model
from lendcart.llm.secrets import find_secrets
from lendcart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from lendcart.sources.tables import read_table
from tests.support import assert_same_rows, collect_sorted_rows


def save_and_reload(spark, model, model_dir):
    save_model(spark, model, str(model_dir))
    return load_model(spark, type(model), str(model_dir))


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return read_table(spark, data_dir, "documents")


@pytest.mark.parametrize(
    "labelled", ["true", "false"], ids=["fitted", "without weights"]
)
def test_toxicity_model_round_trip(spark, docs, data_dir, tmp_path, labelled):
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(labelled))
    loaded = save_and_reload(spark, model, tmp_path)
    assert_same_rows(
        score_toxicity(docs, loaded), collect_sorted_rows(score_toxicity(docs, model))
    )


def test_language_model_round_trip_with_counts_table(spark, docs, tmp_path):
    model = fit_language_model(docs, rates=[0.03], max_listed_words=100)
    loaded = save_and_reload(spark, model, tmp_path)
    assert all(str(tmp_path) in path for path in loaded.counts.inputFiles())
    assert_same_rows(
        score_texts(docs, loaded), collect_sorted_rows(score_texts(docs, model))
    )


def test_randomness_model_round_trip(spark, docs, tmp_path):
    model = fit_randomness_model(generate_labelled_strings(docs))
    loaded = save_and_reload(spark, model, tmp_path)
    assert loaded == model
    assert find_secrets(docs, loaded).collect() == find_secrets(docs, model).collect()


def test_extractor_round_trip(spark, data_dir, tmp_path):
    pages = read_table(spark, data_dir, "pages")
    trees = fit_extractor(
        generate_synthetic_pages(spark, 100), BoostingConfig(trees=10)
    )
    loaded = save_and_reload(spark, trees, tmp_path)
    assert_same_rows(
        extract_main_text(pages, loaded),
        collect_sorted_rows(extract_main_text(pages, trees)),
    )


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    original = save_and_reload(spark, RandomnessModel((1.0, 2.0)), tmp_path)
    with pytest.raises(AnalysisException):
        save_model(spark, RandomnessModel((3.0,)), str(tmp_path))
    with pytest.raises(AnalysisException):
        load_model(spark, ToxicityModel, str(tmp_path))
    assert load_model(spark, RandomnessModel, str(tmp_path)) == original
