"""SentencePiece tokens and token alignment against their libraries and brute force, on texts made up for the tests."""

import random
import time
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from batchlens.llm import sentence_pieces, token_alignment

ALPHABET = list("aehtnrsil   \n.,▁é漢🎉1-'s²\t　\x1c\x00_") + ["<|endoftext|>", "<s>", "<0x41>"]
ODD = [None, "", " ", "  ", "\n", "x" * 30_000, "ab" * 5_000, " " * 3_000, "漢" * 500, "it's  two\n\nlines", "▁"]


def texts(seed, n):
    pick = random.Random(seed)
    return ODD + ["".join(pick.choice(ALPHABET) for _ in range(pick.randrange(40))) for _ in range(n)]


def test_pieces_equal_the_library_and_decode_alike(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=sentence_pieces.read_model())
    rows = [(k, t, "x") for k, t in enumerate(texts(1, 3000))]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, piece_ids string")
    found = sentence_pieces.encode_texts(docs, decoded_col="decoded")
    again = sentence_pieces.decode_pieces(found.drop("decoded"), text_col="again").collect()
    assert len(again) == len(rows) + 3
    for row in again:
        ids = library.encode(row.text or "")
        assert row.piece_ids == ids and row.again == library.decode(ids), row.text
    assert all(r.decoded == library.decode(r.piece_ids) for r in found.collect())
    assert sentence_pieces.encode_texts(docs.where("false")).collect() == []


def test_pieces_of_any_ids_decode_as_in_the_library():
    library = sentencepiece.SentencePieceProcessor(model_proto=sentence_pieces.read_model())
    own, pick = sentence_pieces.codec(sentence_pieces.read_model()), random.Random(2)
    for _ in range(3000):
        ids = [pick.choice([pick.randrange(3, 32_000), pick.randrange(3, 259)]) for _ in range(pick.randrange(6))]
        assert own.decode(sentence_pieces.np.array(ids, "int32")) == library.decode(ids), ids


def test_encoding_takes_time_in_proportion():
    own = sentence_pieces.PieceCodec(sentence_pieces.read_model())
    pick, took = random.Random(3), []
    word = "".join(pick.choice("aehtnrsil") for _ in range(400_000))
    own.encode(word)
    for part in (word[:100_000], word):
        start = time.process_time()
        own.encode(part)
        took.append(time.process_time() - start)
    assert took[1] < 8 * took[0]


@pytest.fixture(scope="module")
def both():
    first = tokenizers.Tokenizer.from_str(token_alignment._content(None, token_alignment.BYTE_LEVEL_FILE).decode())
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_proto=sentence_pieces.read_model())


def brute_force(text, first, second):
    """Ids of both, and the groups between common ends, from the tokens' bytes alone."""
    if not text:
        return [], [], []
    a, b, plain = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text), (" " + text).encode()
    shown = token_alignment._shown_bytes()
    a_bytes = [bytes(shown[c] for c in first.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(a_bytes) != plain or b"".join(b_bytes) != plain:
        return [], [], []
    a_ends, b_ends = [list(accumulate(map(len, x))) for x in (a_bytes, b_bytes)]
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, n = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append((a[i:k], b[j:n]))
        i, j = k, n
    return a, b, groups


def test_alignment_matches_brute_force(spark, both):
    rows = [(k, t, 0) for k, t in enumerate(texts(4, 1500))]
    docs = spark.createDataFrame(rows + [rows[-1]], "doc_id long, text string, links int")
    aligned = token_alignment.align_texts(docs).withColumn("row", F.monotonically_increasing_id()).cache()
    expected = {k: brute_force(t, *both) for k, t, _ in rows}
    found = aligned.collect()
    assert len(found) == len(rows) + 1
    counts = Counter()
    for row in found:
        a, b, groups = expected[row.doc_id]
        assert (row.n_a, row.n_b) == (len(a), len(b)), rows[row.doc_id]
        assert row.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        links = [(x[-1], y[-1]) for x, y in groups]
        assert row.links == [x << 32 | y for x, y in links]
        counts.update(links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for limit in (10, 1_000_000):  # few pairs are frequent, or all
        scores = {r.row: r for r in token_alignment.score_links(aligned, token_alignment.count_links(aligned), limit).collect()}
        for row in found:
            links = [(x[-1], y[-1]) for x, y in expected[row.doc_id][2]]
            if links:
                assert scores[row.row].count_sum == sum(counts[x] for x in links)
                assert scores[row.row].n_best == sum(counts[x] == most[x[1]] for x in links)
            else:
                assert row.row not in scores


def test_new_words_are_aligned_together(both):
    """A call of a tokenizer costs as much as many words, so new words share one."""
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.calls = tokenizer, 0

        def encode(self, *args, **options):
            self.calls += 1
            return self.tokenizer.encode(*args, **options)

    own = token_alignment.Aligner(*(token_alignment._content(None, x) for x in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECE_FILE)))
    own.first, own.second = Counting(own.first), Counting(own.second)
    text = " ".join(f"{word}{k}é" for k, word in enumerate(["stone", "mill", "river"] * 200))
    a, b, groups, _ = own.align(text)
    expected = brute_force(text, *both)
    assert (a, b, groups.count(";") + 1) == (len(expected[0]), len(expected[1]), len(expected[2]))
    assert own.first.calls == own.second.calls == 1
    assert own.align(text)[:3] == (a, b, groups) and own.first.calls == 1
