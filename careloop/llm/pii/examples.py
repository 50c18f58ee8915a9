"""Synthetic training examples for users without annotated data. All values are randomly generated, not real PII."""

from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from careloop.llm.pii.patterns import Span, extract_digits, iban_remainder, passes_luhn

# Template placeholders: # is a digit, % a hex digit, ^ an uppercase letter or digit, ~ any letter or digit,
# ? any letter, * a word and & a name.
_ALPHABETS = {
    "#": digits,
    "%": digits + "abcdef",
    "^": ascii_uppercase * 3 + digits,
    "~": ascii_letters + digits,
    "?": ascii_letters,
}

_DATE_TEMPLATES = (
    "19##-0#-1#",
    "1#.0#.19##",
    "0#/2#/19##",
    "2# March 19##",
    "July 1#, 19##",
    "# & 19##",
    "& 1#, 20##",
)
_KEY_TEMPLATES = ("%" * 18, "%" * 32, "%" * 40, "~" * 12, "~" * 24, "~" * 32)

# Each entry is (kind, value templates, context templates). Entries of kind None are negative examples.
_SOURCES = (
    (
        "mailbox",
        ("*@*.com", "*.##@*#.*.com", "*.*@*.org", "*_#@*.de"),
        ("{}", "mail {}", "<{}>"),
    ),
    (
        "mailbox",
        ("* [at] * [dot] com", "*.* (at) * (dot) org", "* at * dot com", "*[at]*.net"),
        ("{}", "write to {}"),
    ),
    (
        "network_address",
        ("1##.##.#.1##", "##.1##.1##.##", "20#.1##.##.#", "#.##.21#.1##"),
        ("{}", "from {}"),
    ),
    (
        "network_address",
        ("2001:db8:%%%%::%%%%", "fe80::%%%%:%%%:%%%%", "2%%%" + ":%%%%" * 7),
        ("{}", "host {}"),
    ),
    (
        "account",
        ("4" + "#" * 15, "5### #### #### ####", "4###-####-####-####"),
        ("{}", "card {}"),
    ),
    ("account", ("37" + "#" * 13, "34## ###### #####"), ("{}", "card {}", "Amex {}")),
    (
        "account",
        (
            "DE00 #### #### #### #### ##",
            "GB00 ^^^^ #### #### #### ##",
            "FR00" + "#" * 23,
        ),
        ("{}", "IBAN {}"),
    ),
    (
        "telephone",
        ("+1 (###) ###-####", "+49 ## #######", "+44 #### ######", "+33#########"),
        ("{}", "call {}"),
    ),
    (
        "telephone",
        ("(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"),
        ("{}", "call {}", "Tel: {}"),
    ),
    (
        "telephone",
        ("0## #### ####", "0#########", "###-####", "0###/#######"),
        ("call {}", "Tel: {}", "phone {}", "fax {}"),
    ),
    ("national_id", ("###-##-####",), ("{}", "SSN {}", "SSN: {}")),
    (
        "national_id",
        ("#########", "C########", "### ## ####"),
        ("SSN {}", "passport {}", "passport no. {}"),
    ),
    (
        "secret",
        (
            "AKIA" + "^" * 16,
            "ghp_" + "~" * 36,
            "sk-" + "~" * 32,
            "xoxb-#####-" + "~" * 20,
        ),
        ("{}", "key {}"),
    ),
    (
        "secret",
        _KEY_TEMPLATES,
        (
            'token = "{}"',
            "token={}",
            "api_key: {}",
            "secret = '{}'",
            "password={}",
            "Bearer {}",
        ),
    ),
    (
        "secret",
        ("sk-" + "?" * 32, "ghp_" + "?" * 36, "AKIA" + "^" * 16),
        ("{}", "key {}"),
    ),
    (
        "secret",
        ("?" * 12, "?" * 24, "?" * 32),
        ("Bearer {}", "token={}", "api_key: {}"),
    ),
    (
        "secret",
        ("*##", "&#!*", "*", "&####"),
        ("password={}", "password: {}", 'passwd = "{}"', "PASSWORD={}"),
    ),
    (
        "person",
        ("&", "& &", "& &-&"),
        (
            "Mr. {}",
            "Mrs {}",
            "Ms. {}",
            "Dr. {}",
            "Dr {}",
            "Prof. {}",
            "Herr {}",
            "Frau {}",
        ),
    ),
    (
        "person",
        ("&", "& &", "& & &"),
        (
            "Mme {}",
            "Sra. {}",
            "Dear {},",
            "my name is {}",
            "Name: {}",
            "Mr {}",
            "Mrs. {}",
        ),
    ),
    (
        "person",
        ("& &", "& & &", "& &-&"),
        ("contact {}", "Contact: {}", "Regards, {}", "Author: {}"),
    ),
    (
        "street",
        ("## & Street", "### & Avenue", "# & & Road", "#### & Drive", "## & Lane"),
        ("{}", "lives at {}"),
    ),
    (
        "birth_date",
        _DATE_TEMPLATES,
        ("born on {}", "born {}", "date of birth: {}", "DOB {}"),
    ),
    (
        None,
        _DATE_TEMPLATES,
        ("{}", "on {}", "updated {}", "published on {}", "date: {}"),
    ),
    (
        None,
        (
            "#",
            "##",
            "###",
            "20##",
            "#,###",
            "##.##",
            "#.#",
            "#.##.#",
            "1#:##",
            "#1st",
            "#-##",
        ),
        ("{}", "version {}", "({})"),
    ),
    (
        None,
        (
            "& #",
            "& & #.#",
            "^^ ^^-^^ #.#",
            "## &",
            "## * &",
            "& &, * #",
            "20## & &",
            "## ## ###",
            "# * ## * #",
        ),
        ("{}",),
    ),
    (
        None,
        (
            "########",
            "978-#-###-#####-#",
            "3##.9##.#.4##",
            "1#:##:##",
            "#" * 10,
            "^^^-####",
        ),
        ("{}", "order {}", "ISBN {}"),
    ),
    (
        None,
        ("#" * 16, "4" + "#" * 15, "37" + "#" * 13, "#### #### #### ####", "#" * 13),
        ("{}", "{}", "order {}"),
    ),
    (
        None,
        ("%" * 7, "%" * 40, "*##", "*#*", "https://*.com/*/####", "@*"),
        ("{}", "commit {}", "see {}", "id = {}"),
    ),
    (
        None,
        ("* *", "* * &", "*. &"),
        (
            "password {}",
            "the secret {}",
            "a token {}",
            "name is {}",
            "Dear {}",
            "* dot {}",
        ),
    ),
    (None, ("& &",), ("{}", "*. {}", "*. {} *")),
    (
        None,
        ("& &", "& & &", "& & & &", "^^^ & & &", "& & & & & & & &"),
        ("{}", "the {}", "in {}"),
    ),
    (
        None,
        ("*&", "*&&&", "&&", "&&&&&", "&&&&&&", "****", "*-*-*", "*_*_*", "*/*/*"),
        ("{}", "see {}", "bearer of {}"),
    ),
)
_COMMON_WORDS = "a and as at be by for from in is it of on or that the this to was with der und de la el".split()


def generate_synthetic_examples(
    per_source: int = 100, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield lines containing one or two values among filler words, along with their PII spans."""
    rng = Random(seed)
    for source in _SOURCES * per_source:
        text, spans = _random_filler(rng), []
        for kind, value_templates, context_templates in [
            source,
            *rng.sample(_SOURCES, rng.random() < 0.25),
        ]:
            prefix, suffix = (
                _fill_template(part, rng)
                for part in rng.choice(context_templates).split("{}")
            )
            value = _fill_template(rng.choice(value_templates), rng)
            if kind == "account" or kind is None and value.replace(" ", "").isdigit():
                value = _with_checksum(value, is_valid=kind == "account")
            text = f"{text} {prefix}".lstrip()
            spans += [Span(kind, len(text), len(text) + len(value))] if kind else []
            text = f"{text}{value}{suffix}{rng.choice(['', '', '', '.', ','])} {_random_filler(rng)}".rstrip()
        yield text, spans
    for _ in range(per_source):
        yield _generate_adjacent_cards(rng)


def _generate_adjacent_cards(rng: Random) -> tuple[str, list[Span]]:
    """Generate an example with two adjacent card numbers.

    In the other examples, a number next to a span usually means that the span is incomplete.
    """
    first, second = (
        _with_checksum(_fill_template("#" * 16, rng), is_valid=True) for _ in range(2)
    )
    prefix = f"{_random_filler(rng)} ".lstrip()
    spans = [
        Span("account", start, start + 16) for start in (len(prefix), len(prefix) + 17)
    ]
    return f"{prefix}{first} {second} {_random_filler(rng)}".rstrip(), spans


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char in "*&":
            return _random_word(rng) if char == "*" else _random_word(rng).title()
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _random_filler(rng: Random) -> str:
    words = (
        rng.choice([*_COMMON_WORDS, *["*"] * 20, "*,", "*. &", "*. &", "* &"])
        for _ in range(rng.randint(0, 4))
    )
    return _fill_template(" ".join(words), rng)


def _with_checksum(account: str, is_valid: bool) -> str:
    if account[0].isalpha():
        return f"{account[:2]}{98 - iban_remainder(account.replace(' ', '')):02d}{account[4:]}"
    variants = (account[:-1] + digit for digit in account[-1] + digits)
    return next(
        variant
        for variant in variants
        if passes_luhn(extract_digits(variant)) == is_valid
    )
