"""Made-up texts with known personal data, for fitting and measuring the detector.

Everything is drawn at random: numbers, names, keys and the words around them.
Each text holds one thing that looks like personal data and either is (an
unmarked phone number, a written-out address, a card number among other digits,
a secret) or is not (dates, amounts, order numbers, checksums, places).
"""

from __future__ import annotations

import random

PHONE_WORDS = ("call", "phone", "tel.", "mobile:", "llame al", "teléfono", "appelez le", "téléphone:", "Telefon", "Handy:", "fax", "whatsapp")
SECRET_NAMES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "clave", "passwort", "pwd")
OTHER_NAMES = ("commit", "sha1:", "id =", "file", "checksum:", "version =", "build", "ref", "digest =", "color =")
NUMBER_NAMES = ("order", "no.", "invoice", "ref.", "page", "pedido", "Artikel", "total", "EUR", "$", "isbn", "id", "in", "")
ENDINGS = ("com", "org", "net", "edu", "de", "fr", "es", "cl", "io", "co.uk")
LETTERS = "abcdefghijklmnopqrstuvwxyz"


class Examples:
    """A reproducible stream of made-up examples."""

    def __init__(self, seed: int):
        self.pick = random.Random(seed)

    def digits(self, shape: str) -> str:
        """``shape`` with every 9 as a digit and every 8 as a digit other than 0."""
        return "".join(self.pick.choice("0123456789") if c == "9" else self.pick.choice("123456789") if c == "8" else c for c in shape)

    def word(self) -> str:
        return "".join(self.pick.choices(LETTERS, k=self.pick.randrange(2, 10)))

    def words(self) -> str:
        return " ".join(self.word() for _ in range(self.pick.randrange(0, 6)))

    def card(self) -> str:
        body = self.digits("499999999999999")
        total = sum(int(d) for d in body[1::2]) + sum(int(d) * 2 - 9 * (int(d) > 4) for d in body[::2])
        number = body + str(-total % 10)
        return self.pick.choice((number, " ".join(number[k:k + 4] for k in range(0, 16, 4))))

    def key(self) -> str:
        alphabet = self.pick.choice(("0123456789abcdef", "0123456789ABCDEF", LETTERS + LETTERS.upper() + "0123456789", LETTERS + "0123456789_-"))
        return "".join(self.pick.choices(alphabet, k=self.pick.choice((12, 16, 20, 24, 32, 40, 64))))

    def personal(self) -> tuple[str, str, str]:
        """Kind, what stands before the value, and the value."""
        kind = self.pick.choice(("phone", "email", "card", "secret"))
        if kind == "phone":
            if self.pick.random() < 0.3:  # an area code in brackets tells by itself
                return kind, self.word(), self.digits(self.pick.choice(("(899) 899-9999", "(89) 8999 9999")))
            shape = self.pick.choice(("899-899-9999", "899 899 9999", "0899 9999999", "08 99 99 99 99", "899999999", "8 9999 9999", "899.899.9999"))
            return kind, self.pick.choice(PHONE_WORDS), self.digits(shape)
        if kind == "email":
            at, ending = self.pick.choice((" (at) ", " [at] ", "(at)", "[at]", " at ")), self.pick.choice(ENDINGS)
            dot = self.pick.choice((" dot ", " (dot) ", " [dot] ")) if at == " at " or self.pick.random() < 0.5 else "."
            return kind, self.word(), f"{self.word()}{at}{self.word()}{dot}{ending.replace('.', dot)}"
        if kind == "card":
            return kind, f"{self.digits('8999')} -", self.card()
        name = self.pick.choice(SECRET_NAMES)
        name = name.upper() if self.pick.random() < 0.3 else name
        return kind, name + self.pick.choice((" = ", ": ", "=", " = \"", ": '")), self.key()

    def other(self) -> tuple[str, str]:
        """What stands before something harmless, and the thing."""
        sort = self.pick.randrange(5)
        if sort == 0:
            return self.pick.choice(OTHER_NAMES) + " ", self.key()
        if sort == 1:
            return self.word(), f"{self.word()} at {self.word()}.{self.pick.choice((self.word(), *ENDINGS))}"
        if sort == 2:
            return self.pick.choice(NUMBER_NAMES), self.digits(self.pick.choice(("8999 9999 9999 9999", "8999999999999999")))
        shapes = ("2089-09-19 19:29:39", "19/09/2089", "8.999.999", "8,999,999.99", "8 999 999", "899999999", "8999999", "978-8-99-999999-9", "1989-2019",
                  "89999999999", "0.99999999", "8999-9999", "89 899 999", "899999-99", "10-20-30-40-50", "2089 2088 2087")
        return self.pick.choice(NUMBER_NAMES), self.digits(self.pick.choice(shapes))

    def text(self, personal: bool) -> tuple[str, str | None, int, int]:
        """A text, the kind of its value (None if harmless) and where the value stands."""
        kind, before, value = self.personal() if personal else (None, *self.other())
        start = f"{self.words()} {before}"
        start += "" if start[-1:] in " =\"'" else " "
        end = start[-1:] if start[-1:] in "\"'" else ""
        return f"{start}{value}{end}{self.pick.choice((' ', '. ', ', '))}{self.words()}", kind, len(start), len(start) + len(value)
