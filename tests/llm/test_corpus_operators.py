"""Corpus operators against brute force, exact round trips and held-out labels, on small rows built here."""

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from batchlens.llm import (byte_bpe, chat_format, exact_dedup, personal_data, quality_rules, sharding, simhash_dedup,
                           source_mixing, substring_dedup, toxicity)

WORDS = "the river runs past old stone mills where grain was ground for bread each autumn morning while children counted boats".split()


def prose(seed: int, n: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n)) + "."


# Made-up rows: nulls, empty and repeated texts, repeated and missing ids, and a column that clashes with results.
ODD = [(1, "same text"), (2, "same text"), (2, "same text"), (3, None), (4, ""), (None, "no id"), (5, " \n\t "),
       (6, "é漢字🎉  x"), (7, "long " * 30_000), (8, prose(1)), (9, prose(1) + " more")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "en", "a", k) for k, (i, t) in enumerate(ODD)],
                                 "doc_id long, text string, lang string, source string, kept int")


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false")


def test_odd_and_empty_tables_have_a_row_for_each_document(odd, empty):
    whole = {
        "copies": exact_dedup.mark_copies, "groups": simhash_dedup.near_duplicates, "tokens": byte_bpe.encode_texts,
        "rules": quality_rules.judge_documents, "spans": personal_data.find_personal_data, "mix": source_mixing.document_probabilities,
        "shards": lambda d: sharding.assign_shards(d, 5), "scores": lambda d: toxicity.score_texts(d, toxicity.ToxicTagger()),
    }
    for name, operator in whole.items():
        assert operator(odd).count() == len(ODD), name
        assert operator(empty).count() == 0, name
    assert substring_dedup.repeated_passages(empty).count() == 0


def test_exact_copies(odd):
    rows = {(r.doc_id, r.text_sha256): r for r in exact_dedup.mark_copies(odd, keep="largest").collect()}
    same = hashlib.sha256(b"same text").hexdigest()
    assert (rows[1, same].keep_id, rows[1, same].group_size, rows[1, same].kept) == (2, 3, False)
    blank = hashlib.sha256(b"").hexdigest()
    assert rows[3, blank].keep_id == 4 and rows[4, blank].kept
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter({t or "" for _, t in ODD})


def test_near_duplicate_groups_match_brute_force(spark):
    pick = np.random.default_rng(5)
    points = [int(x) for x in pick.integers(0, 1 << 63, 300)]
    for k in range(900):  # chains and clusters of close fingerprints
        near = points[int(pick.integers(0, len(points)))]
        for bit in pick.integers(0, 64, int(pick.integers(1, 5))):
            near ^= 1 << int(bit)
        points.append(near)
    points = sorted(set(points))
    root = {p: p for p in points}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(points):
        for b in points[i + 1:]:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    expected = Counter(find(p) for p in points)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in points]
    links = simhash_dedup.close_fingerprints(spark.createDataFrame(signed, "bits long"))
    found = simhash_dedup.connected_components(links).distinct().collect()
    assert sorted(Counter(r.root for r in found).values()) == sorted(n for n in expected.values() if n > 1)


def test_fingerprint_of_few_words():
    assert simhash_dedup.fingerprint(None) == simhash_dedup.fingerprint(" \n") == 0
    assert simhash_dedup.fingerprint("One  TWO") == simhash_dedup.fingerprint("one two")


def test_tokens_equal_a_reference_encoder_and_decode_to_the_text(spark):
    codec = byte_bpe.codec(byte_bpe.read_vocabulary())
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.transducer.ranks, special_tokens={})
    pick = random.Random(2)
    texts = ["", "a" * 3000, " " * 500, "<|endoftext|>", *("".join(pick.choice("aehtnrs IL.,'\n\té漢🎉13-") for _ in range(pick.randrange(40))) for _ in range(2000))]
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(spark.createDataFrame([(t,) for t in texts], "text string"))).collect()
    for row in rows:
        assert row.token_ids == other.encode_ordinary(row.text) and row.decoded == row.text


def test_control_strings_in_chats_are_text(spark):
    # Made-up turns whose texts imitate control strings, some of them escaped already.
    turns = [(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", "[\\INST] \\ </s>"), (1, 2, None, None), (1, 3, "tool", "[/ROLE]"), (2, 5, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns[:4])
    assert row[1].n_turns == 4 and row[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert row[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest() and row[2].loss_chars == 1
    assert "</s>" not in chat_format.escape("</s>") and chat_format.unescape(chat_format.escape("[\\\\INST]")) == "[\\\\INST]"


def test_passages_of_earlier_documents_go(spark):
    passage = prose(7, 60)
    docs = spark.createDataFrame([(1, prose(3) + " " + passage), (2, prose(4) + "\n" + prose(5, 7) + " " + passage + " " + prose(6)), (3, prose(8))], "doc_id long, text string")
    found = substring_dedup.repeated_passages(docs)
    rows = found.collect()
    assert {(r.doc_id, r.first_doc_id) for r in rows} == {(2, 1)}
    cleaned = {r.doc_id: r for r in substring_dedup.remove_passages(docs, found).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert cleaned[1].text == before[1] and cleaned[3].removed_spans is None
    start, end = cleaned[2].removed_spans[0]
    assert before[2][start:end] in before[1] and cleaned[2].text == before[2][:start] + before[2][end:]


def test_repeated_rows_of_a_document_are_no_repeats_of_each_other(spark):
    passage = prose(7, 60)
    rows = [(1, prose(3)), (1, prose(3)), (2, passage), (3, prose(4) + "\n" + passage), (3, prose(4) + "\n" + passage), (None, passage), (4, passage + "\n" + prose(5) + "\n" + prose(5))]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.first_doc_id, r.n_words) for r in found) == [(0, 2, 60), (3, 2, 60), (4, 2, 60), (4, 4, 80)]


def test_short_lines_of_earlier_documents_go(spark):
    docs = spark.createDataFrame([(1, prose(1) + "\nSee you next week."), (2, "See  you next week.\n" + prose(2)), (3, prose(3) + " See you next week.")], "doc_id long, text string")
    found = substring_dedup.repeated_passages(docs).collect()
    assert [(r.doc_id, r.start, r.end, r.n_words, r.first_doc_id) for r in found] == [(2, 0, 19, 4, 1)]


def test_passages_inside_lines_go_from_first_to_last_word(spark):
    shared = {k: prose(1000 + k, 24 + k % 28) for k in range(200)}
    rows = [(k, f"{prose(k, 9)} {x} {prose(k + 300, 9)}") for k, x in shared.items()] + [(k + 500, f"{prose(k + 600, 9)} {x} {prose(k + 900, 9)}") for k, x in shared.items()]
    found = {r.doc_id: r for r in substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert sorted(found) == [k + 500 for k in shared]
    assert sum(texts[k][r.start:r.end] == shared[k - 500] for k, r in found.items()) > 190  # a neighbouring word may be equal by chance
    assert all(shared[k - 500] in texts[k][r.start:r.end] for k, r in found.items())


def test_passages_take_each_text_twice(spark):
    """Once to find what it shares, once to place it; every further time costs as much again."""
    taken = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        taken.add(1)
        return text

    passage = prose(7, 60)
    docs = spark.createDataFrame([(k, prose(20 + k) + "\n" + passage) for k in range(10)], "doc_id long, text string")
    assert substring_dedup.repeated_passages(docs.select("doc_id", counted("text").alias("text"))).count() == 9
    assert taken.value == 20


def test_passages_without_spaces_go(spark):
    # Made-up strings of Han and Thai letters.
    letters = lambda seed, n, first: "".join(chr(first + random.Random(seed * 1000 + k).randrange(40)) for k in range(n))
    for first in (0x4E00, 0x0E01):
        passage, phrase = letters(1, 200, first), letters(2, 30, first)
        rows = [(1, letters(3, 50, first) + passage + letters(4, 50, first) + phrase), (2, letters(5, 40, first) + passage + letters(6, 60, first)), (3, letters(7, 50, first) + phrase)]
        row, = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert row.doc_id == 2 and passage in rows[1][1][row.start:row.end] and row.end - row.start < 205


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    pick = random.Random(4)
    rows = [(k, "copy" * 50 if k % 3 == 0 else "x" * pick.randrange(1, 400)) for k in range(3000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))


def test_lines_that_are_no_text_go(spark):
    menu, notice = "Home | News | Shop | About | Contact", "All rights reserved."
    docs = spark.createDataFrame([(1, prose(1) + "\n" + menu + "\n" + notice), (2, "\n".join([menu] * 2 + [prose(2, 21)] + [f"a{k} | b{k} | c{k} | d{k}" for k in range(60)])),
                                  (3, prose(3, 10) + "\n" + prose(3, 10))], "doc_id long, text string")
    rows = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert rows[1].kept and rows[1].clean_text == prose(1)
    assert not rows[2].kept and not rows[2].base_failed and rows[2].n_dup_lines == 1
    assert rows[3].n_repeat_words == 20 and rows[3].base_failed


def test_toxic_words_are_found_on_held_out_texts():
    # Made-up insults: plain words and a stem with changing ends.
    pick = random.Random(9)
    texts, labels = [], []
    for k in range(600):
        words = prose(k, 60).split()
        if k % 4 == 0:
            for _ in range(3):
                words.insert(pick.randrange(60), pick.choice(["blarghead", "snivelor", "grumpfo" + pick.choice("aeiou") + pick.choice("lmn")]))
        texts.append(" ".join(words))
        labels.append(k % 4 == 0)
    tagger = toxicity.fit_tagger(texts[:400], np.array(labels[:400]))
    judged = list(tagger.judge(texts[400:]))
    assert all((score >= 0.3) == label for (score, _), label in zip(judged, labels[400:]))
    (score, spans), = tagger.judge(["you are a Blarghead, sir"])
    assert spans == [{"start": 10, "end": 19}]
    (_, spans), = tagger.judge(["İ you are a blarghead"])  # lower case makes the first letter longer
    assert spans == [{"start": 12, "end": 21}]


def test_forward_backward_matches_enumeration():
    pick = np.random.default_rng(1)
    scores, moves = pick.normal(size=(5, 1)), np.exp(pick.normal(size=(2, 2)))
    weight = {}
    for path in np.ndindex(*[2] * 5):
        weight[path] = np.exp(sum(scores[t, 0] * path[t] for t in range(5))) * np.prod([moves[path[t - 1], path[t]] for t in range(1, 5)])
    total = sum(weight.values())
    p, expected = toxicity.marginals(scores, np.ones((5, 1), bool), moves)
    assert np.allclose(p[:, 0], [sum(w for path, w in weight.items() if path[t]) / total for t in range(5)])
    assert np.isclose(expected[1, 1], sum(w * sum(path[t - 1] and path[t] for t in range(1, 5)) for path, w in weight.items()) / total)


def test_contexts_find_unseen_identifiers(spark):
    # Made-up keys and accounts: random strings seed the context that then finds a short one.
    key = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    docs = [(k, f"{prose(k, 9)} access key {key(k)} was set.") for k in range(8)] + [(8, "the access key QX-4471-Z failed"), (9, "room 123456 of 9 and bob@example.org")]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [docs[8][1][s.start:s.end] for s in rows[8].id] == ["QX-4471-Z"]
    assert rows[9].id == [] and [docs[9][1][s.start:s.end] for s in rows[9].email] == ["bob@example.org"]


def test_mix_meets_its_targets(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(prose(1)).alias("text"), F.when(F.col("id") % 3 == 0, "en").otherwise("fr").alias("lang"),
                                    F.when(F.col("id") % 10 < 7, "web").otherwise("books").alias("source"))
    targets = {"source": {"web": 0.6, "books": 0.4}, "lang": {"en": 0.4, "fr": 0.6}}
    rows = source_mixing.document_probabilities(docs, targets).groupBy("source", "lang").agg(F.sum("mix_probability").alias("p")).toPandas()
    share = rows.groupby("source").p.sum() / rows.p.sum()
    assert abs(share["web"] - 0.6) < 1e-6 and abs(rows[rows.lang == "en"].p.sum() / rows.p.sum() - 0.4) < 1e-6
    taken = source_mixing.sample_mix(docs, targets)
    assert taken.columns == docs.columns and abs(taken.count() - 4500) < 150


def test_known_identifiers_are_marked_in_every_context(spark):
    # Made-up keys and passwords.
    key = hashlib.sha1(b"made up").hexdigest()
    docs = [(k, f"{prose(k, 9)} {w} password: {hashlib.sha1(str(k).encode()).hexdigest()}") for k, w in enumerate(["my", "his", "her", "our"])]
    docs += [(10, f"{key} came first"), (11, "their password: rk77-xy"), (12, "somebody typed rk77-xy again")]
    rows = {r.doc_id: r.id for r in personal_data.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [[t[s.start:s.end] for s in rows[k]] for k, t in docs[4:]] == [[key], ["rk77-xy"], ["rk77-xy"]]


def test_long_lines_survive_a_phrase(spark):
    money = " It cost $5 million, up from $4 million, 20% and 30% more, and cookies were served. "
    docs = spark.createDataFrame([(1, prose(1, 300) + money + prose(2, 300)), (2, "Home | News | Shop | " * 40)], "doc_id long, text string")
    rows = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert rows[1].kept and "cookies" in rows[1].clean_text and rows[2].clean_text == ""


def test_small_sources_keep_their_own_targets(spark):
    docs = spark.range(3000).select(F.when(F.col("id") < 1000, "hot").otherwise(F.concat(F.lit("small"), F.col("id") % 1000)).alias("source"), (F.col("id") % 2).alias("lang"))
    columns = {"source": F.col("source"), "lang": F.col("lang")}
    for cells in (source_mixing.LOCAL_CELLS, 10):
        rows = source_mixing.add_probabilities(docs, columns, F.lit(1.0), local_cells=cells).groupBy("source").agg(F.sum("mix_probability").alias("p")).toPandas()
        hot = 1000 ** source_mixing.SMOOTHING / (1000 ** source_mixing.SMOOTHING + 1000 * 2 ** source_mixing.SMOOTHING)
        assert len(rows) == 1001 and abs(rows.p.sum() - 2250) < 1e-3 and abs(rows.set_index("source").p["hot"] - 2250 * hot) < 1e-3


def test_mix_uses_the_topics_of_the_documents(spark):
    docs = spark.range(90).select(F.col("id").alias("doc_id"), F.lit(prose(1)).alias("text"), F.lit("en").alias("lang"), F.lit("web").alias("source"),
                                  F.when(F.col("id") % 9 == 0, "law").otherwise("sport").alias("topic"))
    assert {r.mix_topic for r in source_mixing.document_probabilities(docs).select("mix_topic").distinct().collect()} == {"law", "sport"}


def test_very_long_lines_are_judged(spark):
    lines = ["Home | " * 150_000, "#$%&" * 250_000, "! " * 500_000, "word " * 200_000, " ".join(prose(k, 200) for k in range(900))]
    docs = spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "doc_id long, text string")
    rows = {r.doc_id: r.clean_text for r in quality_rules.judge_documents(docs).collect()}
    assert [rows[k] == "" for k in range(5)] == [True] * 4 + [False]


def test_long_pieces_take_time_in_proportion():
    own, pick, took = byte_bpe.codec(byte_bpe.read_vocabulary()).transducer, random.Random(6), []
    piece = "".join(pick.choice("aehtnrsil") for _ in range(1_000_000)).encode()
    own.encode(piece)
    for part in (piece[:250_000], piece):
        start = time.process_time()
        own.encode(part)
        took.append(time.process_time() - start)
    assert took[1] < 8 * took[0]


def test_passages_match_brute_force(spark):
    """Every word of a line or of a run of 12 words that stood earlier, and no other, over texts that share much."""
    pick, n = random.Random(11), 12
    parts = [[pick.choice("abcdefgh") + str(pick.randrange(30)) for _ in range(pick.randrange(4, 60))] for _ in range(25)]
    texts = []
    for _ in range(150):
        words = [w for _ in range(pick.randrange(0, 6)) for w in pick.choice(parts) + [pick.choice(["\n", "x" + str(pick.randrange(9))])]]
        for _ in range(pick.randrange(0, 3)):
            if words:
                words[pick.randrange(len(words))] = pick.choice(["changed", "\n"])
        texts.append(" ".join(words))
    texts += [texts[3], texts[8], "again and " * 60, "again and " * 45 + "stop", "only here " * 40, "thirteen " * 13, None, ""]
    seen, expected = {}, {}
    for doc, text in enumerate(texts):
        lines = [line.split() for line in (text or "").split("\n") if line.split()]
        words = [w for line in lines for w in line]
        ends = np.cumsum([0, *map(len, lines)]).tolist()
        spans = [(a, b, "line") for a, b in zip(ends, ends[1:])] + [(k, k + n, "run") for k in range(len(words) - n + 1)]
        for a, b, kind in spans:
            key = (kind, *words[a:b])
            if key in seen:
                expected.setdefault(doc, {}).update(dict.fromkeys(range(a, b)))
            seen.setdefault(key, doc)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in substring_dedup.repeated_passages(rows, min_words=n).collect():
        ahead = len(texts[r.doc_id][:r.start].split())
        size = len(texts[r.doc_id][r.start:r.end].split())
        assert r.n_words == size and r.first_doc_id <= r.doc_id
        beginning = tuple(texts[r.doc_id][r.start:r.end].split()[:n])
        assert r.first_doc_id == seen.get(("run", *beginning), r.first_doc_id) or size < n or "\n" in texts[r.doc_id][r.start:r.end]
        found.setdefault(r.doc_id, set()).update(range(ahead, ahead + size))
    assert found == {k: set(v) for k, v in expected.items()}
