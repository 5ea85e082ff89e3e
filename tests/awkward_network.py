"""A small network of edge cases the jobs must handle: nulls, duplicates, hot keys and extreme ids.

All data is synthetic, including the deliberately malformed lines.
"""

import random

from kithwork.functions.clock import IDLE_CUTOFF, IDLE_HOURS, NOW

STAR, BOT = 7, 2**40
USERS = [*range(-3, 400), BOT, 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63)]
HOURS = [
    -25,
    -1,
    0,
    1,
    IDLE_HOURS - 1,
    IDLE_HOURS,
    IDLE_CUTOFF,
    IDLE_CUTOFF + 1,
    NOW + 1,
]
WORDS = [
    "Hockey",
    "hockey",
    " Hockey",
    "Hockey\t",
    "",
    " ",
    "Mo",
    " Mo",
    "Mo  Junior",
    "a\tb",
]
WORDS += ["\xa0Mo", "Café", "Café", "\U0001f3d2", "￮", '"Mo"', "\x01Mo\x7f"]
INVALID_NUMBERS = [
    "",
    " ",
    "+",
    "-",
    "1.0",
    "1e3",
    "x",
    "\xa07",
    "7\x7f",
    "7\x85",
    "٧",
    "1 2",
]
INVALID_NUMBERS += [str(2**63), str(-(2**63) - 1), "0x10", "7L", "+-7"]


def generate_tables(seed=1):
    rng = random.Random(seed)
    return {
        "user_profiles": _generate_profiles(rng, [*WORDS, "a,b", "a\r\nb"]),
        "follow_edges": _generate_follows(rng, 9000),
        "activity_log": _generate_activity(rng, 9000),
        "profile_lines": _generate_lines(
            rng, _generate_profiles(rng, WORDS) + _generate_profiles(rng, WORDS)[:150]
        ),
        "follow_lines": _generate_lines(
            rng, _generate_follows(rng, 9000, 8000) + _generate_follows(rng, 50, 9500)
        ),
        "activity_lines": _generate_lines(rng, _generate_activity(rng, 1200)),
        "text_lines": _number_lines(
            rng, [" ".join(rng.choices(WORDS, k=rng.randrange(6))) for _ in range(300)]
        ),
    }


def _maybe_null(rng, value):
    return None if rng.random() < 0.03 else value


def _random_hour(rng):
    spread = rng.choice([60, 3000, 20_000])
    return (
        rng.choice(HOURS)
        if rng.random() < 0.1
        else IDLE_CUTOFF + 20 - rng.randrange(spread)
    )


def _random_user_pair(rng):
    idx = rng.randrange(len(USERS))
    user = USERS[idx]
    neighbor = USERS[idx // 8 * 8 + rng.randrange(8) - 8 * (rng.random() < 0.02)]
    pairs = [(user, STAR), (BOT, user), (STAR, user), (BOT, STAR), (user, neighbor)]
    actor, target = rng.choices(pairs, weights=[6, 6, 1, 2, 4])[0]
    return _maybe_null(rng, actor), _maybe_null(rng, target)


def _generate_profiles(rng, words):
    def random_text():
        return _maybe_null(rng, rng.choice(words))

    return [
        (
            user,
            random_text(),
            random_text(),
            _maybe_null(rng, rng.choice([0, 1, 1, 1, 2, -4])),
            random_text(),
        )
        for user in USERS
        if user in (STAR, BOT) or rng.random() < 0.9
    ]


def _generate_follows(rng, n_rows, first_id=1):
    return [
        (
            rel_id,
            *_random_user_pair(rng),
            _maybe_null(rng, _random_hour(rng)),
            _maybe_null(rng, rng.choice(WORDS)),
        )
        for rel_id in range(first_id, first_id + n_rows)
    ]


def _generate_activity(rng, n_rows):
    rows = [
        (
            action_id,
            *_random_user_pair(rng),
            _maybe_null(rng, rng.choice(WORDS)),
            _maybe_null(rng, _random_hour(rng)),
        )
        for action_id in range(1, n_rows + 1)
    ]
    rows += rng.sample(rows, n_rows // 20) + [(0, BOT, STAR, "again", IDLE_CUTOFF)] * (
        n_rows // 3
    )
    rng.shuffle(rows)
    return rows


def _generate_lines(rng, records):
    lines = [_format_line(rng, record) for record in records]
    return _number_lines(
        rng, [*lines, "", "  ", "\t", ",,,,", "id,a,b,c,d", *lines[:20]]
    )


def _format_line(rng, record):
    fields = ["" if value is None else str(value) for value in record]
    idx = rng.randrange(len(fields))
    rand = rng.random()
    if rand < 0.05:
        fields[idx] = rng.choice(INVALID_NUMBERS)
    elif rand < 0.1:
        fields[idx] = rng.choice(
            [" {} ", "\t{}\x01", "00{}", "+{}", "0" * 30 + "{}"]
        ).format(fields[idx])
    elif rand < 0.13:
        fields = fields[: idx + 1]
    elif rand < 0.16:
        fields += rng.choice([[""], ["", ""], ["extra"], ["", "extra"]])
    elif rand < 0.22:
        fields[3] = str(2**31)
    return ",".join(fields)


def _number_lines(rng, lines):
    files = ["big.txt"] * 200 + [f"small {i}.txt" for i in range(400)]
    records = [(3 * i, rng.choice(files), line) for i, line in enumerate(lines)]
    rng.shuffle(records)
    return records
