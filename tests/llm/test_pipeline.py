"""Test the corpus pipeline end to end, with a case for each stage. The insults are synthetic and target no one."""

from pathlib import Path
from random import Random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from equity_engine.llm.pieces import load_model
from equity_engine.workspace import create_small_df
from tests.llm.corpora import generate_words, add_extra_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(
    spark, folder: str, texts: dict[int, str | None], toxic_ids: set[int]
) -> None:
    rows = (
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], text and len(text) or None)
        for doc_id, text in texts.items()
    )
    docs = add_extra_columns(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA),
        "n_lines",
        "removed_lines",
        "copies",
        "score",
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in texts if doc_id < 200]
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_transforms_previous_stage_output(spark, folder, monkeypatch):
    rng, toxic_ids = Random(0), set(range(0, 240, 8))

    def generate_lines(count: int) -> str:
        return "\n".join(" ".join(generate_words(rng, 30)) for _ in range(count))

    texts = {
        doc_id: generate_lines(3) + " stupid worthless idiot" * (doc_id in toxic_ids)
        for doc_id in range(240)
    }
    unique_text = generate_lines(2)
    near_duplicate = generate_lines(2)
    texts |= {
        300: texts[1],
        301: f"{texts[2]}\n{unique_text}",
        302: near_duplicate,
        303: f"{near_duplicate} more",
        304: None,
        305: "",
    }
    write_corpus(spark, folder, texts, toxic_ids)

    stage_inputs = {}

    def capture_input(name, stage):
        def run(spark, docs, data_dir):
            stage_inputs[name] = docs.toPandas()
            return stage(spark, docs, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_input(*stage) for stage in corpus_pipeline.STAGES],
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    tokenized_rows = corpus_pipeline.run(spark, folder).collect()

    raw, non_toxic, line_deduped, doc_deduped, mixed = stage_inputs.values()
    assert all(
        list(docs.columns) == list(raw.columns) for docs in stage_inputs.values()
    )
    assert set(raw.doc_id) - set(non_toxic.doc_id) == toxic_ids
    assert set(non_toxic.doc_id) - set(line_deduped.doc_id) == {300}
    assert line_deduped.loc[
        line_deduped.doc_id == 301, ["text", "n_chars", "n_lines"]
    ].values.tolist() == [[unique_text, len(unique_text), "extra"]]
    assert set(line_deduped.doc_id) - set(doc_deduped.doc_id) == {303}
    words_before, words_after = (
        docs.text.str.split().str.len().sum() for docs in (doc_deduped, mixed)
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 3 * 45
        and mixed.doc_id.value_counts().max() == 2
    )

    tokenizer = SentencePieceProcessor(model_proto=load_model().serialized)
    assert sorted(
        (row.doc_id, tokenizer.decode(row.token_ids)) for row in tokenized_rows
    ) == sorted(zip(mixed.doc_id, mixed.text))
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in tokenized_rows
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1


def test_pipeline_handles_empty_corpus(spark, folder):
    write_corpus(spark, folder, {}, set())
    assert corpus_pipeline.run(spark, folder).collect() == []
