"""Classifiers on small made-up corpora: held-out accuracy and odd rows."""

import random
import re

from mercurio.llm import licenses

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "eit", "gr"]}


def text(rng, lang, n=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_every_licence_of_a_text_is_found():
    short = ["Licensed under CC BY 4.0.", "This work is licensed under the GNU General Public License, version 3.", "Released under the MIT License."]
    for order in (short, short[::-1], short[1:] + short[:1]):
        text = " ".join(order)
        found = licenses.find_notices(text, tuple(licenses.NOTICES))
        assert [text[n["start"]:n["end"]] + "." for n in found] == order
    assert all(re.search(licenses.CUE, " ".join(re.findall("{(.*?)}", text))) for _, text in licenses.NOTICES)


def test_name_version_and_terms_tell_licences_apart():
    def named(text):
        return [n["license"] for n in licenses.find_notices(text, tuple(licenses.NOTICES))]

    assert {name: named(re.sub("[{}]", "", text)) for name, text in licenses.NOTICES} == {name: [name] for name, _ in licenses.NOTICES}
    assert named("This work is licensed under the GNU General Public License, version 2.") == ["GPL-2.0"]
    assert named("This work is licensed under the GNU General Public License, version 7.") == []
    assert named("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General\n"
                 "Public License as published by the Free Software Foundation; either version 2.1 of the License") == ["LGPL-2.1"]
    assert named("Licensed under CC BY-ND 4.0. Released under CC BY 3.0.") == ["CC-BY-ND-4.0", "CC-BY-3.0"]


def test_ranked_notices_equal_a_trial_of_every_notice_everywhere():
    """Notices with words changed, among words that notices use too."""
    notices = tuple(licenses.NOTICES)
    parsed = licenses._parsed(notices)
    rng = random.Random(8)
    filler = "the use of software is granted under a permission or license version 2 and this work for copy gnu general public cc by 4 3".split()

    def every_trial(text):
        places = list(licenses._WORD.finditer(text))
        words = [licenses._word(w) for w in places]
        matches = []
        for (name, _), notice in zip(notices, parsed):
            for at in range(len(words)):
                if match := licenses._confirmed(words, at, notice, 0.2):
                    matches.append((match[0] - sum(map(len, notice)), *match[1:], name))
        kept = []
        for _, first, last, name in sorted(matches):
            if all(last <= start or end <= first for start, end, _ in kept):
                kept.append((first, last, name))
        return [(places[first].start(), places[last - 1].end(), name) for first, last, name in sorted(kept)]

    total = 0
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            notice = re.sub("[{}]", "", rng.choice(notices)[1]).split()
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(notice))
                notice[at:at + rng.randint(0, 1)] = [rng.choice(filler)]
            words += notice + rng.choices(filler, k=rng.choice([0, 3, 30]))
        text = " ".join(words)
        found = [(n["start"], n["end"], n["license"]) for n in licenses.find_notices(text, notices)]
        assert found == every_trial(text)
        total += len(found)
    assert total > 100
