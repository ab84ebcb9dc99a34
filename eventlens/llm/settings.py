"""Production settings shared by the named queries and the pipeline stages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32

from eventlens.llm.documents import assign_fold, read_table
from eventlens.llm.packing.sequences import split_documents
from eventlens.llm.tokens.vocabulary import TokenizerFile
from eventlens.llm.toxicity.classifier import ToxicityModel, train_toxicity_model

COSINE_THRESHOLD = 0.9
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
TOKEN_LIMIT = 512


def load_tokenizer() -> TokenizerFile:
    """Load the corpus tokenizer from the directory set in TOKENIZER_DIR."""
    return TokenizerFile.read(TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifier."""
    return assign_fold(4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the documents in `data_dir`, excluding held-out labels."""
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels_df)


def build_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces, each with its token ids and their CRC-32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    pieces_df = split_documents(docs, load_tokenizer(), END_ID)
    return pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")
