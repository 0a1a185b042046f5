"""Static term lists and character mappings for the toxicity scorer."""

# Weighted seed terms that are toxic in nearly any English context. Labeled data extends this list.
SEED_TERMS = {
    "asshole": 1.0,
    "bastard": 0.8,
    "bitch": 1.0,
    "dumbass": 1.0,
    "fuck off": 1.5,
    "fuck you": 1.5,
    "go to hell": 1.0,
    "idiot": 1.0,
    "imbecile": 1.0,
    "kill yourself": 2.0,
    "moron": 1.0,
    "piece of shit": 1.5,
    "scumbag": 1.0,
    "shut up": 0.5,
    "stupid": 0.7,
}

# Allowlist of harmless phrases containing a word that is often used as an insult.
ALLOWED_PHRASES = (
    "bastard file",
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "keep it simple stupid",
    "no stupid questions",
    "pond scum",
    "shut up shop",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
)

# Cyrillic and Greek lookalikes for each Latin letter.
HOMOGLYPHS = {
    "a": "АаΑα",
    "b": "ВΒ",
    "c": "Сс",
    "d": "ԁ",
    "e": "ЕеΕε",
    "h": "НһΗ",
    "i": "ІіΙι",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}

# Leetspeak substitutions of digits and symbols for letters. "1" can also represent "l".
LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SYMBOLS = {"!": "i", "$": "s", "@": "a"}
