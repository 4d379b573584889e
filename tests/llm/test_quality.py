import random
import re

from larder.llm import quality

WORD, SYMBOL = r"[^\x20\x09-\x0D]+", r"[#*$%&|<>]"


def by_hand(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(SYMBOL, text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a", "b", "é🙂", " ", " ", "\n", "\t", "#", "!", "\x0b", " "]) for _ in range(n))
             for n in range(0, 240, 3)]
    texts += [None, "", "\n\n", "a b c a b c", "a a a a", "x y", " lead", "trail ", "q " * 9000]
    got = quality.judged(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, n_words int"))
    rows = got.collect()
    assert len(rows) == len(texts) and got.columns.count("n_words") == 1
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(r.text)


def test_rules(spark):
    good = " ".join(f"word{i} of the" for i in range(40))
    cases = {good: [], "word of the": ["too_short"], " ".join(["same of the"] * 40): ["repeats_itself"],
             " ".join(f"w{i}# of the" for i in range(40)): ["symbols"], " ".join(f"word{i}" for i in range(99)): ["stop_words"],
             "\n".join([good] + ["line"] * 9): ["repeated_lines"], "": ["too_short", "stop_words"]}
    rows = quality.judged(spark.createDataFrame([(t,) for t in cases], "text string")).collect()
    assert {r.text: r.broken_rules for r in rows} == cases
