"""End-to-end pipeline tests, plus a check of every query on empty tables. The credential is synthetic."""

import random
import zlib
from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from lakewright.catalog import get_module_queries
from lakewright.llm import queries
from lakewright.session import run_concurrently, staged
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support.frames import create_df, records, to_sorted_tuples, values


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(0)
    texts = [make_prose(rng, 100) for _ in range(13)] + [
        make_prose(rng, 99) + " password=made-up-1234"
    ]
    texts += [texts[0].upper(), texts[1], None, "", "12 34"]
    rows = [
        (i, text, "aa" if i % 3 else None, "b" if i % 2 else "a", None)
        for i, text in enumerate(texts)
    ]
    docs = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows + rows[:1]))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1] if results else docs, "unused")))
    identified_df, deduplicated_df, redacted_df, mixed_df, packed_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert values(identified_df, "doc_id") == [0, *range(16)] and values(
        deduplicated_df, "doc_id"
    ) == list(range(14))
    expected = [*texts[:13], texts[13].replace("made-up-1234", "[REDACTED]")]
    assert to_sorted_tuples(redacted_df, "doc_id", "text") == list(enumerate(expected))
    assert Counter(values(mixed_df, "source")) == {"a": 10, "b": 4}
    assert values(packed_df.filter("start = 0"), "doc_id") == values(mixed_df, "doc_id")


def test_language_filter_keeps_all_documents_in_unlabelled_corpus(spark):
    docs = documents(spark, ["some words", "more words"], lang=None)
    assert corpus_pipeline.keep_identified_languages(spark, docs, "unused").count() == 2


def test_pipeline_handles_edge_case_texts(spark, odd_corpus, odd_texts):
    packed_doc_ids = {
        chunk["doc_id"] for chunk in records(corpus_pipeline.run(spark, odd_corpus))
    }
    assert (
        len(packed_doc_ids)
        == len({odd_texts[doc_id] for doc_id in packed_doc_ids} - {None, ""})
        > 50
    )


def test_job_resumes_from_failed_stage(warehouse, tmp_path, monkeypatch, capsys):
    texts = [make_prose(random.Random(seed), 60) for seed in range(5)]
    documents(warehouse.spark, [*texts, texts[0], None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    arguments = ["--data", str(tmp_path), "--warehouse", warehouse.root]
    with monkeypatch.context() as patch, pytest.raises(FileNotFoundError):
        patch.setenv("TOKENIZER_DIR", str(tmp_path))
        corpus_pipeline.main(arguments)
    corpus_pipeline.main([*arguments, "--start-at", "packing"])

    tables = [warehouse.table(f"corpus/{name}") for name, _ in corpus_pipeline.STAGES]
    assert [(table.current().number, table.count()) for table in tables] == [
        (1, 6),
        *[(1, 5)] * 4,
    ]
    assert (
        capsys.readouterr().out == "packing: 5 rows\n"
        and not warehouse.abandoned_work()
    )


def test_exported_sequences_match_packing_layout(warehouse, capsys):
    texts = [make_prose(random.Random(size), size) for size in range(0, 3000, 150)]
    warehouse.store("corpus/source_mixing", documents(warehouse.spark, texts))
    corpus_pipeline.main(
        [
            "--data",
            "unused",
            "--warehouse",
            warehouse.root,
            "--start-at",
            "packing",
            "--sequences",
        ]
    )

    sequences = dict(
        to_sorted_tuples(
            warehouse.table("corpus/sequences").read(), "sequence_id", "ids"
        )
    )
    chunks = to_sorted_tuples(
        warehouse.table("corpus/packing").read(),
        "sequence_id",
        "offset",
        "length",
        "ids_crc32",
    )
    assert {len(ids) for ids in sequences.values()} == {4 * 2048} and {
        chunk[0] for chunk in chunks
    } == set(sequences)
    assert all(
        zlib.crc32(sequences[seq_id][4 * offset :][: 4 * length]) == crc
        for seq_id, offset, length, crc in chunks
    )
    assert capsys.readouterr().out.endswith(f"sequences: {len(sequences)} rows\n")


def test_empty_tables_give_empty_results(spark, empty_corpus):
    jobs = [
        corpus_pipeline.run,
        *(
            query
            for query in get_module_queries(queries).values()
            if query is not queries.read_table
        ),
    ]
    results = run_concurrently(
        spark, *(partial(job, spark, empty_corpus) for job in jobs)
    )
    assert len(results) == 11 and not any(map(records, results))
