"""Made-up sentences with and without personal data, to train and calibrate the selection.

Every name, number, account and key below is drawn at random and belongs to nobody.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

FILLER = ("the of report was and house then they said with la des que der und haben ser los para "
          "order shipped version build commit section page result total measured").split()


def _digits(rng: random.Random, n: int) -> str:
    return "".join(rng.choice("0123456789") for _ in range(n))


def _word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghilmnoprstuv") for _ in range(rng.randint(3, 9)))


def _account(rng: random.Random) -> str:
    """An account number whose check digits are right."""
    country, body = rng.choice(["DE", "FR", "ES", "GB"]), _digits(rng, rng.choice([16, 18, 20]))
    check = 98 - int(body + "".join(str(int(c, 36)) for c in country) + "00") % 97
    plain = f"{country}{check:02d}{body}"
    return plain if rng.random() < 0.5 else " ".join(plain[i:i + 4] for i in range(0, len(plain), 4))


def _key(rng: random.Random) -> str:
    return "".join(rng.choice("0123456789abcdef" if rng.random() < 0.9 else "ghijkXYZ") for _ in range(rng.randint(20, 40)))


def _long_key(rng: random.Random) -> str:
    """A key in base64, or a token of three such parts."""
    draw = lambda marks, n: "".join(rng.choices(string.ascii_letters + string.digits + marks, k=n))
    if rng.random() < 0.5:
        return draw("+/", rng.randint(20, 400)) + rng.choice(["", "=", "=="])
    return f"eyJ{draw('_-', rng.randint(17, 40))}.eyJ{draw('_-', rng.randint(30, 500))}.{draw('_-', 43)}"


def _password(rng: random.Random) -> str:
    """A short password: words with digits or signs, or several words in one."""
    if rng.random() < 0.4:
        return "".join(_word(rng) for _ in range(3))
    tail = rng.choice([_digits(rng, rng.randint(1, 4)), rng.choice("!$%&*#?") + _digits(rng, 2), _word(rng) + _digits(rng, 1)])
    return rng.choice([str, str.capitalize])(_word(rng) + rng.choice(["", "_", "-"])) + tail + _word(rng)


def _service_key(rng: random.Random) -> str:
    """A key that shows by its beginning which service issued it."""
    start, marks, size = rng.choice([("AKIA", string.ascii_uppercase + string.digits, 16), ("ghp_", string.ascii_letters + string.digits, 36),
                                     ("sk_live_", string.ascii_letters + string.digits, 24), ("AIza", string.ascii_letters + string.digits + "_-", 35)])
    return start + "".join(rng.choices(marks, k=size - 1)) + _digits(rng, 1)


def _private_key(rng: random.Random) -> str:
    kind = rng.choice(["", "RSA ", "EC ", "OPENSSH "])
    lines = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=64)) for _ in range(rng.randint(3, 26))]
    return "\n".join([f"-----BEGIN {kind}PRIVATE KEY-----", *lines, f"-----END {kind}PRIVATE KEY-----"])


def _address(rng: random.Random) -> str:
    """A web address or file path with numbers in it."""
    parts = [rng.choice([_word(rng), f"{_word(rng)}-{_word(rng)}", _digits(rng, rng.randint(1, 6))]) for _ in range(rng.randint(2, 6))]
    return rng.choice(["www.{}.com/", "/{}/", "{}.org/", "//{}.net/"]).format(_word(rng)) + "/".join(parts) + rng.choice(["", ".html", f"/{_digits(rng, 4)}"])


def _personal(rng: random.Random) -> tuple[str, str]:
    """A lead-in and the personal data after it."""
    at, dot = rng.choice([(" (at) ", "."), (" [at] ", " [dot] "), (" at ", " dot "), ("(at)", "(dot)")])
    return rng.choice([
        (rng.choice(["mail me: ", "contact ", "write to ", ""]), f"{_word(rng)}.{_word(rng)}{at}{_word(rng)}{dot}com"),
        (rng.choice(["call ", "phone: ", "tel. ", "mobile ", "fax "]),
         rng.choice(["({}) {}-{}", "{}-{}-{}", "{} {} {}"]).format(_digits(rng, 3), _digits(rng, 3), _digits(rng, 4))),
        (rng.choice(["ssn ", "social security ", "insurance no. ", "id: "]),
         rng.choice(["{}-{}-{}", "{}{}{}"]).format(_digits(rng, 3), _digits(rng, 2), _digits(rng, 4))),
        (rng.choice(["iban ", "account: ", "bank ", ""]), _account(rng)),
        (rng.choice(['token = "', "password: ", 'api_key="', "secret ", "apikey: "]), _key(rng)),
        (rng.choice(['token = "', "password: ", 'api_key="', "secret=", "Authorization: Bearer ", "apikey: "]), _long_key(rng)),
        (rng.choice(["password: ", "password=", "passwd=", 'pwd = "', "secret: "]), _password(rng)),
        (rng.choice(["", "key ", "aws_access_key_id=", "with "]), _service_key(rng)),
        ("", _private_key(rng)),
    ])


def _harmless(rng: random.Random) -> tuple[str, str]:
    """Text of a similar shape that is nobody's data."""
    return rng.choice([
        ("look", f" at {_word(rng)}.{_word(rng)} now"),
        (rng.choice(["he was", "sold"]), f" at {_word(rng)}.The {_word(rng)}"),
        (rng.choice(["", "total ", "sum "]), f"{_digits(rng, 3)} {_digits(rng, 3)} {_digits(rng, 3)}"),
        (rng.choice(["part ", "order ", "isbn ", ""]), f"{_digits(rng, 3)}-{_digits(rng, 3)}-{_digits(rng, 4)}"),
        (rng.choice(["code ", "lot ", "part "]), f"{_digits(rng, 3)}-{_digits(rng, 2)}-{_digits(rng, 4)}"),
        (rng.choice(["order ", "total ", "invoice ", "lot ", "", ""]), _digits(rng, 9)),
        (rng.choice(["the password: ", "your token: ", "a secret: "]), _word(rng)),
        ("", f"AB{_digits(rng, 2)} {_digits(rng, 4)} {_digits(rng, 4)}"),
        (rng.choice(["commit ", "hash ", "sha ", ""]), _key(rng)),
        (rng.choice(["digest ", "sha512-", "hash ", "checksum "]), _long_key(rng).split(".")[0]),
        (rng.choice(["see ", "https:", "file ", ""]), _address(rng)),
        ("", "_".join(_word(rng) for _ in range(4))), ("", "-".join(_word(rng) for _ in range(5))),
        ("", "".join(_word(rng) for _ in range(rng.randint(3, 6)))), ("", _digits(rng, rng.randint(16, 24))),
    ])


def labelled_examples(count: int, seed: int = 11) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Texts, each with the ranges of its personal data."""
    rng = random.Random(seed)
    for _ in range(count):
        personal = rng.random() < 0.5
        lead, data = (_personal if personal else _harmless)(rng)
        before = " ".join(rng.choices(FILLER, k=rng.randint(2, 8))) + " " + lead
        text = before + data + " " + " ".join(rng.choices(FILLER, k=4))
        yield text, [(len(before), len(before) + len(data))] if personal else []
