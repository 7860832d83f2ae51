"""Per-document token counts, computed without materializing token ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length
from tokenizers.models import BPE

from treeframe.llm.arrays import to_python_objects
from treeframe.llm.documents import select_texts
from treeframe.llm.tokenizer import PreTokenizer, TokenizerFile, token_text
from treeframe.llm.vocabulary import BROADCAST_TERMS, count_terms, sum_over_terms
from treeframe.operators.staging import materialize_if_expensive, written


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_terms: int = BROADCAST_TERMS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row using a byte-level BPE tokenizer.

    Tokens never cross pre-token boundaries, so each distinct pre-token in the corpus is tokenized
    once. The token counts are then joined to per-document pre-token frequencies and summed.
    ``broadcast_terms`` sets how many pre-tokens are joined without a shuffle; it does not affect
    the results.

    Null or empty text has zero tokens, a special token counts as one, and nothing is truncated.
    Duplicate rows and rows with a null id each get a result. Other columns are ignored, and empty
    input returns no rows.
    """
    tokenizer = TokenizerFile.load(tokenizer_path)
    pre_tokenizer = PreTokenizer(tokenizer.specials)
    model = BPE(tokenizer.vocabulary, tokenizer.merges)
    special_tokens = {token.encode() for token in tokenizer.specials}

    def count_term_tokens(term: bytes) -> int:
        return 1 if term in special_tokens else len(model.tokenize(token_text(term)))

    @arrow_udf("long")
    def count_tokens_udf(terms: pa.Array) -> pa.Array:
        return pa.array(map(count_term_tokens, to_python_objects(terms)), pa.int64())

    texts = materialize_if_expensive(select_texts(docs))
    vocabulary = written(
        count_terms(texts, pre_tokenizer).withColumn(
            "n_tokens", count_tokens_udf("term")
        )
    )
    term_sizes = vocabulary.withColumn("n_bytes", length("term"))
    totals = sum_over_terms(
        texts, pre_tokenizer, term_sizes, ["n_bytes", "n_tokens"], {}, broadcast_terms
    )
    return totals.selectExpr(
        "doc_id", "bigint(n_bytes) AS n_bytes", "bigint(n_tokens) AS n_tokens"
    )
