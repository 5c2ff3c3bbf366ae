"""The text rules in plain Python, to compare the column expressions with."""

import regex

from chatdigest.functions.text import ENGLISH_STOP_WORDS


def words(text):
    return [word.decode() for word in text.encode().split()]


def terms(text):
    found = regex.findall(
        r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*", (text or "").lower()
    )
    return [term for term in found if term not in ENGLISH_STOP_WORDS]


def sentences(text):
    result, closed = [], True
    for word in words(text):
        result.append(word if closed else f"{result.pop()} {word}")
        closed = word[-1] in ".!?"
    return result


def summary(text):
    if not text:
        return "No text"
    lead = []
    for word in words(text):
        lead.append(word)
        if len(lead) == 150 or (len(lead) >= 10 and word[-1] in ".!?"):
            break
    return " ".join(lead)


def key_sentences(text):
    split = sentences(text)
    distinct = [set(terms(sentence)) for sentence in split]
    weights = [
        sum(len(own & other) for other in distinct) / (len(own) + 1) for own in distinct
    ]
    chosen = []
    for place in sorted(range(len(split)), key=lambda place: -weights[place]):
        if sum(split[taken].count(" ") + 1 for taken in chosen) < 10:
            chosen.append(place)
    return " ".join(" ".join(split[place] for place in sorted(chosen)).split(" ")[:150])
