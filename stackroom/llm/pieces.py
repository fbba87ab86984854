"""Split documents and conversations into pieces that fit in a training sequence.

Each piece has its example's id, its token offset within that example (`start`), its `length`, its number of
`loss_tokens`, its token `ids`, and a `loss_mask` with one byte (0 or 1) per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackroom.llm.corpus import select_document_texts
from stackroom.llm.tokens import ID_BYTES, TokenEncoder, tokenize
from stackroom.operators.sequences import running_total, scan_groups
from stackroom.scratch import materialize, self_contained

_N_TOKENS = f"length(ids) DIV {ID_BYTES}"


def split_documents(
    documents: DataFrame, encoder: TokenEncoder, longest: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most `longest` tokens.

    All tokens contribute to the loss, and `doc_tokens` holds the full document length. Null or empty text yields a
    single end token. Rows with a null id are dropped, and duplicate ids keep the maximum text.
    """
    examples = tokenize(select_document_texts(documents), encoder).withColumn(
        "doc_tokens", F.expr(_N_TOKENS)
    )
    return _split_token_ids(
        examples, before=F.lit(0), bears_loss=F.lit(True), longest=longest
    )


def estimate_max_pieces(documents: DataFrame, longest: int) -> int:
    """Return an upper bound on the row count of `split_documents` without tokenizing, as a token is at least one byte."""
    return (
        documents.selectExpr(
            f"sum(zeroifnull(octet_length(text)) DIV {longest} + 1)"
        ).first()[0]
        or 0
    )


@self_contained
def conversation_pieces(
    turns: DataFrame, encoder: TokenEncoder, longest: int, learned: str = "assistant"
) -> DataFrame:
    """Concatenate each conversation's turns and split them into pieces of at most `longest` tokens.

    `turns` has `conv_id`, `turn`, `role` and `text`. Only the `learned` role contributes to the loss. Rows with a
    null `conv_id` are dropped, and identical rows are deduplicated. Null turn numbers sort first, and distinct
    turns with the same number are all kept, in a deterministic order.
    """
    turns = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id", "turn", "role", "CAST(text AS string) AS text"
    )
    tokenized = materialize(
        tokenize(turns.distinct(), encoder).withColumn("digest", F.sha2("ids", 256))
    )
    with_offsets = scan_groups(
        tokenized,
        ["conv_id"],
        ["turn", "role", "digest"],
        through=running_total(F.expr(_N_TOKENS)),
    )
    fragments = _split_token_ids(
        with_offsets,
        F.expr(f"through - {_N_TOKENS}"),
        F.col("role").eqNullSafe(learned),
        longest,
    )
    by_piece = fragments.groupBy("conv_id", F.expr(f"start DIV {longest} AS piece"))
    return by_piece.agg(
        F.min("start").alias("start"), *concat_token_aggs("start")
    ).drop("piece")


def concat_token_aggs(order_by: str) -> list[Column]:
    """Return aggregate expressions that concatenate a group's pieces, sorted by `order_by`, and sum their token counts."""
    sum_aggs = [F.sum(name).alias(name) for name in ("length", "loss_tokens")]
    concat_aggs = [
        F.expr(f"listagg({name}) WITHIN GROUP (ORDER BY {order_by}) AS {name}")
        for name in ("ids", "loss_mask")
    ]
    return sum_aggs + concat_aggs


def _split_token_ids(
    df: DataFrame, before: Column, bears_loss: Column, longest: int
) -> DataFrame:
    """Split each row's `ids`, which start at token offset `before` in their example, at multiples of `longest`."""
    end_offset = before + F.expr(_N_TOKENS)
    boundaries = F.explode(
        F.sequence(before - before % longest, end_offset - 1, F.lit(longest))
    )
    start = F.greatest("cut", before)
    length = F.least(F.col("cut") + longest, end_offset) - start
    columns = {
        "start": start,
        "length": length,
        "loss_tokens": F.when(bears_loss, length).otherwise(0),
        "ids": F.substring("ids", ID_BYTES * (start - before) + 1, ID_BYTES * length),
        "loss_mask": F.repeat(F.char(bears_loss.cast("int")), length.cast("int")).cast(
            "binary"
        ),
    }
    return df.withColumn("cut", boundaries).withColumns(columns).drop("cut")
