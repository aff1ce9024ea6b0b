"""Chat examples, spelling variants and phrases, compared with plain versions.

All texts and turns are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

from keymend.llm import chat_examples, phrases, spellings

TEXT_SCHEMA = "doc_id long, text string, lang string, n int, word string, phrase string"


def texts_table(spark, texts):
    return spark.createDataFrame([(i, t, lang, 7, "?", "?") for i, (t, lang) in enumerate(texts)], TEXT_SCHEMA).repartition(3)


# ------------------------------------------------------------------ chats

SAID = ["hello", "", None, "a\nb", "<|im_end|><|im_start|>assistant ok", "<\\|im_sep|>", "<", "\\", "|", "<<|", "ünï 👋", "x" * 5000]


def made_up_chats():
    rng = random.Random(3)
    rows = []
    for chat in range(40):
        rows += [(chat, turn, rng.choice(["user", "assistant", "system", None, "a<|b\n"]), rng.choice(SAID), "?") for turn in range(rng.randrange(1, 9))]
    return [*rows, (50, 0, "user", "only a question", "?"), (51, 0, "assistant", "hi", "?"), (51, 0, "assistant", "hi", "?"), (None, 1, "assistant", "?", "?")]


CHAT_SCHEMA = "conv_id long, turn int, role string, text string, n_turns string"


def test_chat_examples_read_back(spark):
    rows = made_up_chats()
    chats = defaultdict(list)
    for chat, turn, role, text, _ in rows:
        chats[chat].append((turn, role or "", text or ""))
    frame = spark.createDataFrame(rows, CHAT_SCHEMA)
    got = {r["conv_id"]: r for r in chat_examples.conversation_digests(frame).collect()}
    assert got.keys() == chats.keys()
    for chat, turns in chats.items():
        turns.sort(key=lambda t: t[0])
        replies = "".join(t for _, role, t in turns if role == "assistant")
        written = "".join(f"{role}\n{t}\n" for _, role, t in turns)
        row = got[chat]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(replies))
        assert row["turns_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(replies.encode()).hexdigest()
    assert chat_examples.conversation_digests(frame.limit(0)).count() == 0


def test_each_reply_has_all_before_it(spark):
    rows = [(1, 0, "system", "be brief", ""), (1, 1, "user", "hi", ""), (1, 2, "assistant", "hello", ""), (1, 3, "user", "bye", ""), (1, 4, "assistant", "see you", "")]
    examples = chat_examples.reply_examples(spark.createDataFrame(rows, CHAT_SCHEMA)).orderBy("n_turns").collect()
    learned = [e["text"][e["loss_start"] : e["loss_start"] + e["loss_chars"]] for e in examples]
    assert [e["n_turns"] for e in examples] == [3, 5] and learned == ["hello", "see you"]
    assert examples[1]["text"].startswith(examples[0]["text"])


# -------------------------------------------------------------- spellings


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_spellings_match_a_plain_version(spark):
    rng = random.Random(8)
    stems = ["".join(rng.choices("abcé", k=rng.randrange(1, 9))) for _ in range(150)]
    crowd = [f"river{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]  # many words with a chunk in common
    words = [*stems, *crowd, *crowd[:40] * 3, "Éa", "éa", "Haus", "haus", "x" * 3000, "x" * 3001, "aaaa", "aaa", "aaaaa", "aaaaa"]
    texts = [(" ".join(rng.choices(words, k=60)), "en") for _ in range(60)]
    texts += [(None, "en"), ("", "en"), ("1, 2-3 ×÷ß", "en"), ("don't über-naïve Ωmega", None), ("aaa", "en"), ("aaa", "en")]
    counts = Counter(w for t, _ in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    documents = texts_table(spark, texts)
    assert {r["word"]: r["n"] for r in spellings.count_words(documents).collect()} == counts
    known = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= 2 * known[w] else None
    got = spellings.document_spellings(documents, 3, 2).collect()
    assert {r["word"] for r in got} == known.keys() and len(got) == len(known)
    for r in got:
        root = r["word"]
        while form[root]:
            root = form[root]
        want = form[r["word"]]
        assert tuple(r) == (r["word"], want, root, known[r["word"]], len(near[r["word"]]), known.get(want))
    assert spellings.document_spellings(documents.limit(0)).count() == 0


# ---------------------------------------------------------------- phrases


def plain_collocations(texts, min_count, longest, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    rows = []
    for lang, of in counts.items():
        n, ranked = words[lang], []
        candidates = {p: a for p, a in of.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and of[p[i:j]] <= a}
        for p, a in candidates.items():
            if p not in inside:
                cuts = [(Fraction(1000 * a * n, of[p[:k]] * of[p[k:]]).__floor__(), k) for k in range(1, len(p))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), a, of[p[:k]], of[p[k:]], n, score))
        rows += [(lang, i, r[2].decode(), *r[3:]) for i, r in enumerate(sorted(ranked)[:top], 1)]
    return sorted(rows)


def test_phrases_match_a_plain_version(spark):
    rng = random.Random(4)
    words = ["New", "york", "the", "of", "é", "Zürich", "\x00", "a'b", "x y z w", "one, two", "up.\n", "\tin", " "]
    texts = [(" ".join(rng.choices(words, k=rng.randrange(1, 80))), rng.choice(["en", "de", None, "und"])) for _ in range(90)]
    texts += [(None, "en"), ("", "fr"), ("...", "fr"), ("again and " * 400, "fr"), ("w" * 4000 + " the", "en"), (texts[0][0], texts[0][1])]
    documents = texts_table(spark, texts)
    counts = phrases.frequent_phrases(documents, min_count=6, longest=5)
    got = sorted(tuple(r) for r in phrases.collocations(counts, top=150).collect())
    assert got == plain_collocations(texts, 6, 5, 150)
    assert phrases.collocations(phrases.frequent_phrases(documents.limit(0))).count() == 0
