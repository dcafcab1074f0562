"""Tests for language identification: string kernel, regression and held-out accuracy. The languages are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starload.llm import queries
from starload.llm.language import (
    LanguageSettings,
    fit_language_model,
    train,
    compute_normalized_spectra,
)
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    table,
    write_corpus,
)
from tests.support import collect_multiset

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("schu", "tzä", "pfo", "ck"),
    "cc": ("ва", "же", "ны", "ло"),
}
FAST_SETTINGS = LanguageSettings(examples=600, landmarks=60)


def text_in(lang, seed, num_words=40):
    return generate_text(seed, num_words, SYLLABLES[lang])


def make_labelled_documents(docs_per_language):
    languages = list(SYLLABLES) * docs_per_language
    return [
        make_document(doc_id, text_in(lang, doc_id), lang=lang)
        for doc_id, lang in enumerate(languages)
    ]


def test_kernel_counts_shared_ngrams_of_every_length():
    texts = ["banana bandana", "Banana, BAND!", "żółw", "ananas"]

    def get_ngrams(text):
        padded = f"   {text.lower().replace(',', ' ').replace('!', ' ')}   "
        return {
            padded[start : start + length]
            for start in range(len(padded) - 3)
            for length in range(1, 5)
        }

    expected = [
        [
            len(get_ngrams(a) & get_ngrams(b))
            / (len(get_ngrams(a)) * len(get_ngrams(b))) ** 0.5
            for a in texts
        ]
        for b in texts
    ]
    spectra = compute_normalized_spectra(texts, LanguageSettings(hash_bits=20))
    np.testing.assert_allclose(spectra @ spectra.T, expected, atol=1e-6)


def test_predicts_dominant_language_of_full_text():
    rows = make_labelled_documents(10)
    model = train(
        [row["text"] for row in rows], [row["lang"] for row in rows], FAST_SETTINGS
    )
    mixed_texts = [
        f"{text_in('aa', 0, 3_000)} {text_in('cc', 0, 5_000)}",
        f"{text_in('bb', 0, 900)} {text_in('aa', 0, 30)}",
    ]
    assert model.identify_texts(pa.array([*mixed_texts, "Tzäck"])).field(
        "language"
    ).to_pylist() == ["cc", "bb", "bb"]


def test_fit_and_identify_handle_edge_case_rows(spark):
    docs_df = table(
        spark,
        [
            *make_labelled_documents(10),
            *make_edge_case_documents(),
            make_document(800, "12 + 34 = 46 😀", lang="digits"),
        ],
    )
    model = fit_language_model(docs_df, FAST_SETTINGS)
    predictions = (
        docs_df.select("doc_id", model.identify("text").alias("guess"))
        .select("doc_id", "guess.*")
        .collect()
    )
    assert model.languages == ("aa", "bb", "cc", "xx") and len(predictions) == 42
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {
        800,
        900,
        901,
        902,
        None,
    }
    assert {
        row.language for row in predictions if row.doc_id in (903, 904, 905, 906)
    } == {"xx"}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_empty_training_set_predicts_undetermined(spark):
    prediction_col = fit_language_model(table(spark, [])).identify("text")
    assert set(
        collect_multiset(
            table(spark, make_labelled_documents(1)).select(prediction_col["language"])
        )
    ) == {("und",)}


def test_predictions_do_not_depend_on_sources_or_held_out_labels(spark, tmp_path):
    rows = make_labelled_documents(8)
    before_df = queries.language_predictions(
        spark, write_corpus(tmp_path / "before", documents=rows)
    )
    held_out_ids = {
        doc_id for (doc_id,) in collect_multiset(before_df.where("held_out"), "doc_id")
    }
    modified_rows = [
        row
        | {"source": "other"}
        | ({"lang": "zz"} if row["doc_id"] in held_out_ids else {})
        for row in rows
    ]
    after_df = queries.language_predictions(
        spark, write_corpus(tmp_path / "after", documents=modified_rows[::-1])
    )
    assert held_out_ids and collect_multiset(
        before_df, "doc_id", "lang_pred"
    ) == collect_multiset(after_df, "doc_id", "lang_pred")


def test_held_out_accuracy_on_sample_data(spark, medium_dir):
    predictions = queries.language_predictions(spark, medium_dir).toArrow()
    labelled_pdf = predictions.join(
        pq.read_table(f"{medium_dir}/documents.parquet"), "doc_id"
    ).to_pandas()
    assert (
        len(labelled_pdf) == 1_000
        and (labelled_pdf.lang_pred == labelled_pdf.lang)[labelled_pdf.held_out].mean()
        > 0.98
    )
