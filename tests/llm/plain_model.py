"""The language model of whole texts in plain Python, for comparison on small made-up corpora."""

import math
from collections import Counter


def stored(count):
    """A count as the filters give it back: the middle of its half-doubling."""
    return 2 ** ((math.floor(2 * math.log2(count) + 1e-9) + 0.5) / 2) if count else 0


def letter_model(words):
    """The probability of a word's letters, each after up to four before it."""
    runs = [Counter() for _ in range(5)]
    for word, count in words.items():
        text = b" " + word.encode() + b"\n"
        for order in range(5):
            for end in range(order, len(text)):
                runs[order][text[end - order : end + 1]] += count
    letters = sum(count * (len(word.encode()) + 1) for word, count in words.items())

    def probability(word):
        text, total = b" " + word.encode() + b"\n", 0.0
        for end in range(1, len(text)):
            chance = (stored(runs[0][text[end : end + 1]]) + 2 / 256) / (letters + 2)
            for order in range(1, min(end, 4) + 1):
                context = stored(runs[order - 1][text[end - order : end]])
                chance = (min(stored(runs[order][text[end - order : end + 1]]), context) + 2 * chance) / (context + 2)
            total += math.log(min(chance, 1))
        return math.exp(total)

    return probability


def text_scores(texts, held):
    """The log10 probability of each text, given as a list of words, by a model of those not held out."""
    training = [words for key, words in texts.items() if key not in held]
    counts = Counter(word for words in training for word in words)
    pairs = Counter(pair for words in training for pair in zip(["<", *words], [*words, ">"]))
    tokens, ends, single = counts.total(), len(training), sum(count == 1 for count in counts.values())
    unknown, stop = (single + 1) / (tokens + 2), (ends + 0.5) / (tokens + ends + 1)
    spelled = letter_model(counts)

    def alone(word):
        if word == ">":
            return stop
        if not counts[word]:
            return (1 - stop) * unknown * spelled(word)
        return (1 - stop) * (1 - unknown) * (0.9 * counts[word] / tokens + 0.1 * spelled(word))

    def score(words, strength, left_out=0, own=True):
        total = 0.0
        for first, word in zip(["<", *words], [*words, ">"]):
            before = max((ends if first == "<" else counts[first]) - left_out, 0)
            seen = pairs[first, word]
            both = min(max((stored(seen) if seen > 1 else seen) - left_out, 0), before)
            chance = alone(word)
            total += math.log10((both / chance + strength) / (before + strength)) + own * math.log10(chance)
        return total

    best = max((8, 128, 2048, 1e7), key=lambda strength: sum(score(words, strength, 1, own=False) for words in training))
    return {key: score(words, best) for key, words in texts.items()}
