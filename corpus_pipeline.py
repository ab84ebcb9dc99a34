"""Preprocess raw documents into packed training sequences.

    spark-submit --py-files eventlens.zip corpus_pipeline.py DATA OUT

Cheap filters run first to reduce the input to later stages. PII masking runs after near-duplicate
detection because identical placeholders would make different texts look similar.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import stages
from eventlens.llm.documents import read_table
from eventlens.session import build_session
from eventlens.sources.workspace import new_scratch_dir

STAGES = [
    ("quality", stages.drop_low_quality),
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("personal_data", stages.mask_personal_data),
    ("packing", stages.pack),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the packed chunks.

    Each stage's output is written under `output_dir`, which defaults to a new scratch directory.
    """
    docs = read_table(spark, data_dir, "documents")
    return stages.run_stages(
        STAGES, docs, data_dir, output_dir or new_scratch_dir(spark, "corpus")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, de-duplicate and pack a corpus."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out", help="where the stages are stored; give it again to resume"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.out)
