"""Made-up sentences with personal data, from which the finder of personal data learns.

``{kind}`` stands for a value of that kind. ``{phone_end}`` and the like stand for a
shorter form of the value that the same text names elsewhere; ``{call}`` for a phone number
without a country code. All other fields are numbers that are nobody's data.
"""

from __future__ import annotations

import random

#: Fields whose values are personal data, and their kinds.
KINDS = {
    "mail": "email", "mail_end": "email", "ip": "ip", "ip_end": "ip", "card": "card", "card_end": "card",
    "phone": "phone", "phone_end": "phone", "call": "phone",
}
SENTENCES = [
    "Call me at {phone} tonight.", "My number is {phone}.", "Phone: {phone}", "Tel. {call} or write to {mail}.", "Telefon {call}",
    "Fax {call}, please.", "Mobile: {call}.", "Teléfono {phone}", "Téléphone {call}", "Call {call} after noon.",
    "She still has {phone_end} on her list.", "It was {phone_end} again.", "Then {phone_end} rang.", "Try {phone_end} first.",
    "Write to {mail}.", "E-mail: {mail}", "{mail} wrote this.", "Mail {mail_end} if it fails.", "Ask {mail_end} about it.",
    "Card {card} was charged.", "Pay with {card}.", "The card {card_end} is blocked.", "We saw {card_end} once more.",
    "Server {ip} is down.", "Host {ip} answers.", "Request from {ip} at {time}.", "Again {ip_end} asked.",
    "It cost {price} in {year}.", "Order {order} of {date}.", "Version {version} came in {year}.", "At {time} we left.",
    "{count} people came, {count} stayed.", "See page {count} of {isbn}.", "Items {order} and {order} are gone.", "Room {count}, {date}.",
    "The value is {long}.", "key={hex}", "Meet @{name} there.", "Sizes {count} {count} {count} {count}", "Part {code} fits {code}.",
    "Invoice {order}: {price}", "Between {year} and {year} it rose by {count} %.", "{date} {time} done in {long} steps", "id {hex} {order}",
]


def _digits(chosen: random.Random, pattern: str) -> str:
    return "".join(str(chosen.randrange(10)) if c == "#" else c for c in pattern)


def _values(chosen: random.Random) -> dict[str, str]:
    name = chosen.choice(["jo", "ann.lee", "m_weber", "info", "luis7"])
    end = _digits(chosen, chosen.choice(["555-01##", "7946 0###", "### ####", "55501##"]))
    code = chosen.choice(["+1 (2##) ", "+44 20 ", "+49-30-", "+34 9## "])
    card = _digits(chosen, "#### #### #### ###")
    total = sum(d if i % 2 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, card.replace(" ", ""))))
    card += str(-total % 10)
    ip = ".".join(str(chosen.randrange(256)) for _ in range(4))
    return {
        "phone": _digits(chosen, code) + end, "phone_end": end,
        "call": _digits(chosen, chosen.choice(["(0##) ### ####", "0## #### ####", "2##-555-01##", "555-01##"])),
        "mail": f"{name}@site{chosen.randrange(9)}.example", "mail_end": f"{name}@localhost",
        "card": card, "card_end": card.replace(" ", "."), "ip": ip, "ip_end": ip.replace(".", "-"),
        "name": name, "hex": f"{chosen.getrandbits(64):016x}",
    }


NOT_PERSONAL = {
    "price": ["$##.##", "###.## EUR", "#,###"], "year": ["19##", "20##"], "order": ["######", "########", "#-######"],
    "date": ["20##-0#-1#", "1#/0#/20##", "1#.0#.20##"], "version": ["#.#.#", "v#.##"], "time": ["1#:##", "0#:##:##"], "count": ["#", "##", "###"],
    "isbn": ["978-#-###-#####-#"], "long": ["##########", "###########", "################", "#.##########"], "code": ["A#-####", "##-###-X"],
}


def labelled_texts(count: int, seed: int = 1) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """``count`` texts with the spans ``(start, end, kind)`` of their personal data."""
    chosen = random.Random(seed)
    found = []
    for _ in range(count):
        values, text, spans = _values(chosen), "", []
        for sentence in chosen.sample(SENTENCES, 8):
            for part in sentence.replace("}", "{").split("{"):
                if part in NOT_PERSONAL:
                    text += _digits(chosen, chosen.choice(NOT_PERSONAL[part]))
                elif part in values:
                    if part in KINDS:
                        spans.append((len(text), len(text) + len(values[part]), KINDS[part]))
                    text += values[part]
                else:
                    text += part
            text += " "
        found.append((text, spans))
    return found
