"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, and an empty input produces an empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakewright import Warehouse, build_session
from lakewright.llm import language, mixing, queries, secret_scan, simhash
from lakewright.session import staged


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has less than half of its words in any one language.

    The model is fitted on the documents' own ``lang`` labels. If there are no labels, all documents are kept.
    """
    model = language.fit_language_model(docs)
    return language.filter_by_language(docs, model) if model.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 3, and keep the lowest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` for the redacted documents."""
    return secret_scan.redact_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to their target weights, repeating documents up to 3x under the same id."""
    sizes = mixing.measure(docs)
    return mixing.apply_mix(
        docs,
        mixing.plan_mix(
            sizes, mixing.assign_cyclic_weights(sizes, queries.SOURCE_WEIGHTS)
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including repeats, into 2,048-token sequences and return one row per segment."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def build_corpus(
    warehouse: Warehouse, data_dir: str, start_at: str | None = None
) -> dict[str, int]:
    """Write each stage's output to the warehouse table ``corpus/<stage>`` and return the row count per stage.

    A table is overwritten only once its stage completes. To resume after a failure, pass the failed stage as
    ``start_at``; it then reads the previous stage's table.
    """
    spark = warehouse.spark
    stage_names = [name for name, _ in STAGES]
    start = stage_names.index(start_at) if start_at else 0
    row_counts = {}
    docs = (
        warehouse.table(f"corpus/{stage_names[start - 1]}").read()
        if start
        else queries.read_table(spark, data_dir)
    )
    for name, stage in STAGES[start:]:
        table = warehouse.table(f"corpus/{name}")
        with warehouse.working():
            docs = table.read(table.replace(stage(spark, docs, data_dir)))
        row_counts[name] = table.count()
        warehouse.report(table, rows=row_counts[name])
    return row_counts


def export_sequences(warehouse: Warehouse) -> int:
    """Store the token ids of a built corpus as ``corpus/sequences``, a row per sequence, and return their number."""
    table = warehouse.table("corpus/sequences")
    with warehouse.working():
        return table.replace(
            queries.build_training_sequences(
                warehouse.table("corpus/source_mixing").read()
            )
        ).rows_written


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and build the corpus."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder below which the tables are stored",
    )
    parser.add_argument(
        "--start-at",
        choices=dict(STAGES),
        help="take the earlier stages from their stored tables",
    )
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="also store the token ids of every sequence",
    )
    options = parser.parse_args(argv)
    warehouse = Warehouse(
        SparkSession.getActiveSession() or build_session("lakewright corpus"),
        options.warehouse,
    )
    for name, row_count in build_corpus(
        warehouse, options.data, options.start_at
    ).items():
        print(f"{name}: {row_count} rows")
    if options.sequences:
        print(f"sequences: {export_sequences(warehouse)} rows")


if __name__ == "__main__":
    main()
