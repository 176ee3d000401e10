import random
import struct
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models, pre_tokenizers

from marketlake.llm import jobs
from marketlake.llm.tables import read_table
from marketlake.llm.token_counts import UnigramCounter, read_pieces, with_token_counts
from marketlake.llm.token_files import read_token_files, write_token_files
from marketlake.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import select_values_by_key, select_values, to_records

deterministic_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0 　.'!_1aZé新🚀²",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def byte_level():
    path = get_tokenizer_path(jobs.TRAINING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return (
        path,
        TextEncoder(path),
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


def make_unigram_tokenizer(pieces):
    min_score = min(score for _, score in pieces)
    fallback_pieces = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        models.Unigram([*fallback_pieces, *pieces], 0, byte_fallback=True)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
@deterministic_settings
def test_piecewise_encoding_matches_whole_text_encoding(byte_level, texts):
    _, encoder, reference_encode = byte_level
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(reference_encode, texts))


def test_non_byte_level_tokenizers_encode_whole_texts():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Lower  CASE, it's"
    ids, offsets = TextEncoder(path).encode(pa.array([None, text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        and offsets[1] == 0
    )


def test_sample_corpus_forms_contiguous_token_stream_ordered_by_doc_id(
    spark, data_dir, configure, byte_level
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    start, expected = 0, []
    for row in to_records(read_table(spark, data_dir, "documents")):
        ids = [*byte_level[2](row["text"]), 0]
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert [
        tuple(row.values()) for row in to_records(jobs.token_checksums(spark, data_dir))
    ] == expected


def test_writes_all_edge_case_rows_and_refuses_to_overwrite(
    spark, tmp_path, byte_level
):
    path, _, reference_encode = byte_level
    doc_ids = [3, None, 3, -1, 3, 9, None, 9]
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[5]]
    edge_case_df = with_conflicting_columns(
        documents(spark, texts, doc_id=doc_ids), "shard", "ids", "tie_breaker"
    )
    write_token_files(edge_case_df, f"{tmp_path}/out", path, end_id=7)
    rows = sorted(
        to_records(read_token_files(spark, f"{tmp_path}/out")),
        key=lambda row: row["start"],
    )
    assert select_values(rows, "doc_id") == [-1, 3, 3, 3, 9, 9, None, None]
    assert sorted(select_values(rows, "ids")) == sorted(
        [*reference_encode(text), 7] for text in texts
    )
    assert select_values(rows[1:], "start") == [
        row["start"] + row["n_tokens"] for row in rows[:-1]
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(edge_case_df, f"{tmp_path}/out", path)


def test_orc_stripes_are_read_in_parallel_and_pruned_by_doc_id(
    spark, tmp_path, configure, byte_level
):
    configure({"spark.sql.shuffle.partitions": 1, "spark.sql.adaptive.enabled": False})
    corpus = documents(
        spark,
        (" ".join(generate_words(n, 40)) for n in range(12_000)),
        doc_id=range(0, 24_000, 2),
    )
    write_token_files(corpus, f"{tmp_path}/out", byte_level[0], stripe_bytes=100_000)
    [orc_file] = map(orc.ORCFile, tmp_path.glob("out/tokens/*.orc"))
    assert orc_file.nstripes > 3 and (
        orc_file.row_index_stride,
        orc_file.file_version,
    ) == (1000, "0.12")

    def count_scanned_rows(doc_id):
        filtered_df = read_token_files(spark, f"{tmp_path}/out").filter(
            f"doc_id = {doc_id}"
        )
        filtered_df.collect()
        return (
            filtered_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    # An odd doc_id is absent but falls within a row group's min/max range, so only the Bloom filter can prune it.
    assert 0 < count_scanned_rows(12_346) <= 1000 and count_scanned_rows(12_345) == 0
    configure({"spark.sql.files.maxPartitionBytes": 200_000})
    partition_ids = (
        read_token_files(spark, f"{tmp_path}/out")
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids.count() > 3


def test_invalid_utf8_is_tokenized_as_replacement_character(spark):
    corpus = spark.sql(
        "VALUES (1L, CAST(X'61FF62' AS STRING)), (2L, 'a\ufffdb') AS documents(doc_id, text)"
    )
    assert (
        len(set(select_values(to_records(jobs.export_tokens(corpus)), "ids_crc32")))
        == 1
    )
    assert select_values(
        to_records(with_token_counts(corpus, [("▁a", -1.0)]).drop("text")), "n_tokens"
    ) == [5, 5]


def test_empty_input_returns_no_tokens(spark):
    assert to_records(jobs.export_tokens(documents(spark, []))) == []
    assert to_records(with_token_counts(documents(spark, []), [("a", -1.0)])) == []


def test_token_counts_match_tokenizer_tie_breaking():
    rng = random.Random(5)
    for _ in range(300):
        # A small alphabet and integer scores give most words several equally optimal segmentations.
        pieces = {"".join(rng.choices("aab▁é", k=rng.randint(1, 4))) for _ in range(25)}
        scored_pieces = [
            (piece, -float(len(piece) + rng.choice([0, 0, 0, 1])))
            for piece in sorted(pieces)
        ]
        texts = [
            "".join(rng.choices("aaabbé ▁🚀", k=rng.randrange(20))) for _ in range(20)
        ]
        tokenizer = make_unigram_tokenizer(scored_pieces)
        assert UnigramCounter(scored_pieces).count(pa.array(texts)).to_pylist() == [
            len(tokenizer.encode(t)) for t in texts
        ]


def test_token_counts_match_tokenizer_on_sample_corpus_and_edge_case_rows(
    spark, data_dir
):
    pieces = read_pieces(get_tokenizer_path(jobs.COUNTING_VOCABULARY))
    tokenizer = make_unigram_tokenizer(pieces)
    texts = select_values_by_key(
        to_records(read_table(spark, data_dir, "documents")), "doc_id", "text"
    )
    counts = select_values_by_key(
        to_records(jobs.token_counts(spark, data_dir)), "doc_id", "n_tokens"
    )
    assert counts == {
        doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()
    }

    edge_case_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, doc_id=[None] * 2 * len(EDGE_CASE_TEXTS)),
        "n_tokens",
    )
    rows = to_records(with_token_counts(edge_case_df, pieces))
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert select_values(rows, "n_tokens") == [
        len(tokenizer.encode(row["text"] or "")) for row in rows
    ]
