from collections import defaultdict

import pytest
from pyspark.sql.functions import coalesce, lit, xxhash64
from tokenizers import Tokenizer

from tests.llm.corpus import documents, prose
from tidelog.folders import materialize
from tidelog.llm import plans
from tidelog.llm.encoding import resolve_tokenizer_path


def test_sequences_contain_each_chunk_at_its_packed_offset(awkward):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(plans.BYTE_PAIR_FILE)))
    text_col = coalesce("text", lit(""))
    tokens_by_cluster = {
        cluster: [*tokenizer.encode(text, add_special_tokens=False).ids, plans.END_ID]
        for cluster, text in awkward.select(xxhash64(text_col), text_col).collect()
    }
    packed_df = materialize(
        plans.pack_documents(awkward, capacity=700, max_per_source=3), "placed"
    )
    expected = defaultdict(lambda: ([], [], []))
    for chunk in packed_df.orderBy("bin_offset").collect():
        tokens, doc_ids, lengths = expected[chunk.bin_id]
        assert len(tokens) == chunk.bin_offset
        tokens += tokens_by_cluster[chunk.cluster][
            chunk.start : chunk.start + chunk.n_tokens
        ]
        doc_ids.append(chunk.doc_id)
        lengths.append(chunk.n_tokens)

    sequences = plans.fill_sequences(awkward, packed_df, capacity=700).collect()
    assert {row.bin_id: row[1:] for row in sequences} == expected
    assert (
        len(sequences) == len(expected)
        and max(len(row.lengths) for row in sequences) > 1
    )


def test_rejects_texts_that_differ_from_packed_documents(spark):
    packed_df = materialize(
        plans.pack_documents(documents(spark, [prose(1)])), "placed"
    )
    with pytest.raises(Exception, match="other ids than packed"):
        plans.fill_sequences(documents(spark, [prose(2)]), packed_df).collect()
