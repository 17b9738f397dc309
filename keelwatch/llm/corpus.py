"""Shared helpers for preparing operator input and adding output columns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelwatch.operators.scratch import unique_name


def read_corpus_table(
    spark: SparkSession, base_path: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{table_name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and deduplicate by `doc_id`, keeping the row with the greatest `text`.

    The duplicate check reads only the ids, so full rows aren't shuffled if the ids are already unique.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rank_col = unique_name("place")
    window = Window.partitionBy("doc_id").orderBy(
        F.desc("text"), F.to_json(F.struct("*"))
    )
    return (
        docs.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated with `one_row_per_id`. Neither output column contains nulls."""
    return one_row_per_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any with the same names.

    Wrapping it in a generator (`explode`) stops the optimiser from re-evaluating it for each filter on a field.
    """
    temp_col = unique_name("fields")
    df = df.withColumn(temp_col, F.explode(F.array(struct)))
    return df.withColumns(
        {field: df[temp_col][field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace `text`, and recompute `n_chars` if that column exists."""
    docs = with_fields(docs, F.struct(text.alias("text")))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
