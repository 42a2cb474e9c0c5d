"""Made-up odd texts: empty, white space of all kinds, signs, several scripts, special token
strings, and long runs."""

import random

ODD = [
    None, "", " ", "\n", "  \n ", "a", " a", "a ", ".", "a.b,c", "it's 3.5%!", "日本語。", "naïve İstanbul σς", "́",
    "<|endoftext|>", "a <|endoftext|>b", "<s></s><unk><0x0A>", "\x00\x1c\x85\xa0　", "x" * 3000, "ab " * 2000, "  " * 50,
    "same text", "same text", "5×, a", "word÷, x", "÷.", "½. Ⅷ, ²",
]


def random_texts(count: int, seed: int = 7) -> list[str]:
    rnd = random.Random(seed)
    parts = [*"ab cde.,!' \n\t012é*_|<>日²\xa0\r", "'s", "the ", "  ", ", ", ". ", "ß", "aaaa", "=====", "    ", "𝔘", "×", "÷", "²"]
    return ["".join(rnd.choices(parts, k=rnd.randint(1, 40))) for _ in range(count)]


def prose(words: int, seed: int, common: int = 300) -> list[str]:
    """Made-up words in random order."""
    rnd = random.Random(seed)
    return ["w" + "".join(rnd.choices("aeiou", k=2)) + str(rnd.randrange(common)).translate(str.maketrans("0123456789", "bcdfghjklm")) for _ in range(words)]
