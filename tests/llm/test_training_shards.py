import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from epiframe.llm import queries
from epiframe.llm.training_shards import permuted, read_sequences, write_shards
from tests.llm.made_up import ODD_TEXTS, documents, words


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation(size):
    order = permuted(np.arange(size), size, seed=5)
    assert sorted(order.tolist()) == list(range(size))
    assert size < 1000 or order.tolist() != permuted(np.arange(size), size, seed=6).tolist()


def test_round_trip(spark, tmp_path):
    texts = [(t or "").encode() for t in ODD_TEXTS] + [" ".join(words(i, 40 * i)).encode() for i in range(40)]
    rows = [(i, t + b"\xff") for i, t in enumerate(texts)] + [(100, None), (None, b"no id\xff")]
    spark.createDataFrame(rows, "doc_id long, tokens binary").repartition(3).write.parquet(f"{tmp_path}/tokens")
    tokens = spark.read.parquet(f"{tmp_path}/tokens")
    places = write_shards(tokens, f"{tmp_path}/out", stride=64, per_shard=100, padding=b"\xfe").orderBy("slot").collect()
    assert [r["slot"] for r in places] == list(range(len(places)))
    assert all((r["shard"], r["offset"]) == (r["slot"] // 100, r["slot"] % 100 * 64) for r in places)
    sequences = list(read_sequences(f"{tmp_path}/out", 0, len(places), stride=64, per_shard=100))
    assert list(read_sequences(f"{tmp_path}/out", 150, 120, stride=64, per_shard=100)) == sequences[150:270]
    original = [sequences[s] for s in permuted(np.arange(len(places)), len(places), seed=1)]
    assert sorted(b"".join(original).replace(b"\xfe", b"").split(b"\xff")[:-1]) == sorted([*texts, b"no id"])
    for place, sequence in zip(places, sequences):
        assert all(part in rows[i][1] for i, part in zip(place["doc_ids"][:1], sequence.split(b"\xff")) if i is not None)
    assert {i for r in places for i in r["doc_ids"]} >= set(range(len(texts)))


def test_empty_table(spark, tmp_path):
    tokens = spark.createDataFrame([], "doc_id long, tokens binary")
    assert write_shards(tokens, f"{tmp_path}/out").count() == 0


def test_shards_hold_the_token_ids_of_the_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "shared_dir", lambda spark: str(tmp_path))
    texts = [*ODD_TEXTS, *(" ".join(words(i, 90 * i)) for i in range(30))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    count = queries.shuffled_training_sequences(spark, str(tmp_path)).count()
    [folder] = tmp_path.glob("corpus/shards-*")
    sequences = list(read_sequences(str(folder), 0, count))
    ids = np.frombuffer(b"".join(sequences[s] for s in permuted(np.arange(count), count, seed=1)), dtype="<u2")
    library = SentencePieceProcessor(model_proto=queries.sentencepiece_model())
    # This model never gives the unknown token, so that one is padding.
    ids = ids[ids != library.unk_id()]
    found = [part.tolist() for part in np.split(ids, np.flatnonzero(ids == library.eos_id()) + 1)]
    assert sorted(found[:-1]) == sorted([*library.encode(t or ""), library.eos_id()] for t in texts) and not found[-1]
