"""Checksums of formatted conversations, used to verify that formatting is lossless."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from reelrank.llm.chat import parse_turns, extract_loss_texts
from reelrank.llm.expressions import compute_once


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Compute one row of digests per conversation, using only its formatted segments and loss spans.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a line feed;
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans. Partial SHA-256
    hashes cannot be merged, so unlike in formatting, each conversation must fit in a single string.
    """
    loss_text = array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "")
    with_loss_df = segments.select("*", compute_once(trained=loss_text))
    sorted_segments = sort_array(
        collect_list(struct("segment", "formatted", "trained"))
    )
    text_aggs = [
        array_join(sorted_segments[name], "") for name in ("formatted", "trained")
    ]
    merged_df = (
        with_loss_df.filter("n_segments > 1")
        .groupBy("conv_id")
        .agg(*text_aggs, F.sum("n_messages"))
    )
    unsplit_df = with_loss_df.filter("n_segments = 1")[
        "conv_id", "formatted", "trained", "n_messages"
    ]
    parsed_df = unsplit_df.union(merged_df).select(
        "*", compute_once(turns=parse_turns(col("formatted")))
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "n_messages",
    )
