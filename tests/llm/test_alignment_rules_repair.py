"""Token alignment, quality rules and conversation repair against plain versions that look at one text at a time."""

import heapq
import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from librarium.llm import conversation_repair, quality_rules, token_alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
#: Texts made up for the test.
TEXTS = [None, "", " ", "  a  b ", "▁x", "a\n\nb\n c\n", "<s>x</s><|endoftext|> y", "é é 日本語 \U0001F600 x", "\x00 \t\r\n",
         "x" * 3000, " leading words", "a b c", "a b c", *[f"word{i} the cat, sat. " * 9 for i in range(30)]]


def documents(spark, texts):
    """(doc_id, text) with further columns whose names the operators use themselves."""
    rows = [(i, text, "x", 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, words long, pairs long")


# ---------------------------------------------------------------- token alignment

def byte_spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends, strict=False))


def plain_alignment(texts):
    a, b, decoder = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B), ByteLevel()
    a.encode_special_tokens = True
    links, shown = [], []
    for text in texts:
        a_ids, b_ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        # A token of part of a character decodes to a replacement, so lengths come from the byte-level form.
        a_tokens = [a.id_to_token(i) for i in a_ids]
        b_tokens = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
                    for p in map(b.id_to_piece, b_ids)]
        if text and (decoder.decode(a_tokens) != f" {text}" or b"".join(b_tokens) != f" {text}".encode()):
            a_ids, b_ids, a_tokens, b_tokens = [], [], [], []
        a_spans, b_spans = byte_spans(a_tokens), byte_spans(b_tokens)
        links.append([(i, j) for i, p in zip(a_ids, a_spans, strict=True) for j, q in zip(b_ids, b_spans, strict=True)
                      if p[0] < q[1] and q[0] < p[1]])
        cuts = sorted({end for _, end in a_spans} & {end for _, end in b_spans})
        groups = [[",".join(str(i) for i, (s, e) in zip(ids, spans, strict=True) if start <= s and e <= cut)
                   for ids, spans in ((a_ids, a_spans), (b_ids, b_spans))] for start, cut in zip([0, *cuts], cuts, strict=False)]
        digest = sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else ""
        shown.append([len(a_ids), len(b_ids), len(cuts), len(links[-1]), digest])
    counts = Counter(pair for own in links for pair in own)
    best = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    return [(*row[:4], sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), row[4])
            for row, own in zip(shown, links, strict=True)]


def test_alignment_equals_overlaps_of_byte_spans(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", 1_000)
    monkeypatch.setattr(token_alignment, "STRIDE", 7)
    found = token_alignment.align_tokens(documents(spark, TEXTS), A, B).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == plain_alignment(TEXTS)
    assert token_alignment.align_tokens(documents(spark, []), A, B).count() == 0


# ---------------------------------------------------------------- quality rules

def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_statistics_of_texts(spark):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choices(["a", "b\n", "c#", "\t"], k=rng.randrange(90))) for _ in range(60)]
    found = quality_rules.judge(documents(spark, texts), [0.0] * quality_rules.BUCKETS).collect()
    assert [tuple(r)[1:7] for r in sorted(found)] == list(map(plain_statistics, texts))
    assert all(r["kept"] != r["base_failed"] and r["score"] == 0 for r in found)


def test_scores_tell_trusted_texts_from_others(spark):
    rng = random.Random(6)
    text = lambda words: " ".join(rng.choices(words, k=60))
    good, bad = [text([f"kelp{i}" for i in range(50)]) for _ in range(40)], [text([f"spam{i}!!" for i in range(50)]) for _ in range(40)]
    corpus = documents(spark, good + bad)
    weights = quality_rules.fit(documents(spark, good[:20]), corpus)
    found = sorted(quality_rules.judge(corpus, weights).collect())
    assert [r["kept"] for r in found] == [True] * 40 + [False] * 40
    # The score is the mean weight of all n-grams; a word repeated alone has two different ones.
    one = quality_rules.judge(documents(spark, ["kelp1 kelp1"]), weights).first()["score"]
    word = quality_rules.judge(documents(spark, ["kelp1"]), weights).first()["score"]
    pair = 3 * one - 2 * word
    assert min(abs(pair - w) for w in weights) < 1e-9 and min(abs(word - w) for w in weights) < 1e-9
    assert set(quality_rules.fit(documents(spark, []), corpus)) == {0.0}


# ---------------------------------------------------------------- conversation repair

def plain_repair(turns):
    """Cheapest edits by a search over (turns read, last initial)."""
    turns, seen, faults = sorted(turns, key=lambda t: [(v is not None, v or "") if k else (v is not None, v or 0)
                                                       for k, v in enumerate(t)]), set(), []
    for _, role, text in turns:
        said = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    steps = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        moves = [(2, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                moves += [(extra, "K", i + 1, turns[i][1] or " ", turns[i][2])]
                moves += [(2 + extra, "R", i + 1, role, turns[i][2]) for role in ("user", "assistant")]
        for price, edit, further, role, text in moves:
            if (last, role[0]) in steps:
                heapq.heappush(heap, (cost + price, audit + edit, further, steps[last, role[0]], (*lines, f"{role}:{text}")))
    initials, numbers = [(role or " ")[0] for _, role, _ in turns], {n for n, _, _ in turns if n is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), cost, audit,
            sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_are_the_cheapest(spark, monkeypatch):
    rng = random.Random(7)
    # Made-up turns for the test.
    said = ["Hello.", "What now?", "Cut off in", "", " \n", None, "Yes!", "No. ", "é"]
    turns = {c: [(rng.choice([None, 1, 2, 3, 5, 8, 9]), rng.choice(["system", "user", "assistant", "tool", None, ""]), rng.choice(said))
                 for _ in range(rng.randrange(1, 14))] for c in [None, *range(60)]}
    table = spark.createDataFrame([(c, *turn, "x", 1) for c, own in turns.items() for turn in own],
                                  "conv_id long, turn long, role string, text string, id string, place long")
    silent = spark.createDataFrame([(c,) for c in [*turns, 99, 99]], "conv_id long")
    want = {c: plain_repair(own) for c, own in turns.items()} | {99: (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())}
    for size in (4_096, 2):
        monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", size)
        assert {r["id"]: tuple(r)[1:] for r in conversation_repair.repair(table, silent).collect()} == want
    assert conversation_repair.repair(table.limit(0)).count() == 0
