"""Format-preserving pseudonyms for personal numbers, dates, addresses and secrets.

Every value found is checked (check digits of cards and bank accounts, octets of IP
addresses, calendar dates) and then permuted within its format by a keyed Feistel network: half of its
symbols are shifted by amounts that a keyed hash draws from the other half, in turn.
The same value always gets the same pseudonym, in whatever document and with whatever
separators it stands, and two values never share one. All of it is built-in Spark
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.words import let

ROUNDS = 8
#: Dates stay in their era of 200 years, counted from FIRST_DAY; DAYS is the product of DAY_BASES.
FIRST_DAY, DAYS, DAY_BASES = "1900-01-01", 73_049, (17, 4_297)
#: A date is permuted until its day suits. That more steps are needed has a chance of 1 in 10^21, and of
#: 1 in 10^10 in the eras that calendars with four digits for the year cut short.
DATE_STEPS, CALENDAR = 100, ("0001-01-01", "9999-12-31")
#: The countries of international bank account numbers, by the number's length.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}

#: The last group gives nothing back, so that long names don't fill the stack.
EMAIL = r"[\w.%+-]++@[\w-]++(?:\.[\w-]++)++"
OCTETS = r"\d{1,3}(?:\.\d{1,3}){3}(?![.\d]*\d)"
DATE = r"\d{4}-\d\d-\d\d(?!\d)|\d\d/\d\d/\d{4}(?!\d)|\d\d\.\d\d\.\d{4}(?!\d)"
CARD = r"\d{13,19}(?!\w)|\d{4}(?:[ -]\d{4}){3}(?!\w)|\d{4}[ -]\d{6}[ -]\d{5}(?!\w)"
#: Three, three and four digits, or a country code with groups of two to four.
PHONE = (r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w|\.\d)"
         r"|\+\d{1,3}(?:[ -]?\d{2,4}){2,5}(?!\w|\.\d)")
ACCESS_KEY = r"AKIA[0-9A-Z]{16}(?!\w)"
#: The setting's name may begin with other words and stand in quotes.
ASSIGNED = (r"(?i:password|passwd|token|secret|(?:api|access|secret|private)[_-]?key)[\"']?"
            r"\s{0,3}[=:]\s{0,3}[\"']?[\w+/.-]{8,}")
SOCIAL_SECURITY = r"\d{3}-\d\d-\d{4}(?!\w|[.-]\d)"
IBAN = "(?:" + "|".join(rf"(?:{countries})\d\d(?: ?[0-9A-Z]{{4}}){{{n // 4 - 1}}}" + (rf" ?[0-9A-Z]{{{n % 4}}}" if n % 4 else "")
                        for n, countries in IBAN_COUNTRIES.items()) + r")(?!\w)"
SEPARATORS = " ()+-./"

KINDS = {"secret": f"{ACCESS_KEY}|{ASSIGNED}", "email": EMAIL, "ip": OCTETS, "date": DATE, "card": CARD, "phone": PHONE,
         "ssn": SOCIAL_SECURITY, "iban": IBAN}
#: A value begins where no word, number or address is under way, unless a setting's name leads to it.
ANY = ASSIGNED + r"|(?<![\w.%+@-])(?:" + "|".join((KINDS | {"secret": ACCESS_KEY}).values()) + ")"


def permute(symbols: Column, bases: Column, tweak: Column, key: str) -> Column:
    """Permute an array of integers, each below its base, by a keyed Feistel network.

    Even and odd places are the two halves. A place with base 1 never changes.
    """
    def one_round(x: Column, r: Column) -> Column:
        other = F.filter(x, lambda _, i: i % 2 != r % 2)
        drawn = F.sha2(F.concat_ws(",", F.lit(key), tweak, r.cast("string"), F.array_join(other.cast("array<string>"), ",")), 256)
        return let(drawn, lambda d: F.transform(x, lambda v, i: F.when(
            i % 2 == r % 2, F.pmod(v + F.pmod(F.xxhash64(d, i), F.get(bases, i)), F.get(bases, i))).otherwise(v)))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols, one_round)


def _codes(text: Column) -> Column:
    return F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.ascii(c).cast("long"))


def _permute_text(text: Column, kind: str, key: str, classes) -> Column:
    """Permute a text within the character ranges ``classes(code, place) -> (first, size)``."""
    def within(codes: Column) -> Column:
        ranges = F.transform(codes, lambda c, i: F.struct(
            classes(c, i)[0].cast("long").alias("low"), classes(c, i)[1].cast("long").alias("size")))
        return let(ranges, lambda r: let(r["size"], lambda sizes: let(
            permute(F.transform(codes, lambda c, i: c - F.get(r, i)["low"]), sizes, F.lit(kind), key),
            lambda x: F.array_join(F.transform(x, lambda v, i: F.char(v + F.get(r, i)["low"])), ""))))

    return let(_codes(text), within)


def _letters_and_digits(code: Column, _: Column) -> tuple[Column, Column]:
    """Digits, small and capital letters stay among themselves; other characters stay as they are."""
    digit, small, capital = code.between(48, 57), code.between(97, 122), code.between(65, 90)
    return (F.when(digit, 48).when(small, 97).when(capital, 65).otherwise(code),
            F.when(digit, 10).when(small | capital, 26).otherwise(1))


def _hex_digits(code: Column, _: Column) -> tuple[Column, Column]:
    return F.when(code >= 97, 97).otherwise(48), F.when(code >= 97, 6).otherwise(10)


def _phone_digits(code: Column, place: Column) -> tuple[Column, Column]:
    """The first digits of the area code and of the exchange stay 0 to 1, or 2 to 9."""
    leading = place.isin(0, 3)
    return (F.when(leading & (code >= 50), 50).otherwise(48),
            F.when(leading, F.when(code >= 50, 8).otherwise(2)).otherwise(10))


def _card_digits(code: Column, place: Column) -> tuple[Column, Column]:
    """The first digit names the network and stays."""
    return F.when(place == 0, code).otherwise(48), F.when(place == 0, 1).otherwise(10)


def _digits(value: Column) -> Column:
    return F.translate(value, SEPARATORS, "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with all but its separators replaced by ``digits``."""
    chars = F.filter(F.split(value, ""), lambda c: c != "")
    return let(digits, lambda d: F.array_join(F.transform(chars, lambda c, i: F.when(
        _digits(c) != "", F.substr(d, F.length(_digits(F.substr(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), ""))


def luhn_sum(digits: Column) -> Column:
    """The sum whose last digit is 0 for a valid card number."""
    doubled = F.transform(F.reverse(_codes(digits)), lambda c, i: F.when(
        i % 2 == 1, (c - 48) * 2 - F.when(c >= 53, 9).otherwise(0)).otherwise(c - 48))
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda a, x: a + x)


def _card(value: Column, key: str) -> Column:
    def renumbered(digits: Column) -> Column:
        body = _permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), "card", key, _card_digits)
        return let(body, lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))

    return let(_digits(value), lambda d: F.when(luhn_sum(d) % 10 == 0, _refill(value, renumbered(d))))


def _phone(value: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])[ .-]?", 0)
    return let(code, lambda c: let(F.substr(value, F.length(c) + 1), lambda rest: F.concat(
        c, _refill(rest, _permute_text(_digits(rest), "phone", key, _phone_digits)))))


def _social_security(value: Column, key: str) -> Column:
    return _refill(value, _permute_text(_digits(value), "ssn", key, _letters_and_digits))


def _iban(value: Column, key: str) -> Column:
    """The country stays; the check digits are those of the new account."""
    def renumbered(plain: Column, body: Column) -> Column:
        country = F.substr(plain, F.lit(1), F.lit(2))
        rest = F.aggregate(_codes(F.concat(body, country, F.lit("00"))), F.lit(0).cast("long"), lambda a, c: F.when(
            c >= 65, a * 100 + c - 55).otherwise(a * 10 + c - 48) % 97)
        return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), body)

    return let(_digits(value), lambda p: let(F.substr(p, F.lit(5)), lambda body: F.when(
        renumbered(p, body) == p, _refill(value, let(
            _permute_text(body, "iban", key, _letters_and_digits), lambda b: renumbered(p, b))))))


def _ip(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    bases = F.array_repeat(F.lit(256).cast("long"), 4)
    return let(octets, lambda x: F.when(
        F.array_max(x) < 256, F.array_join(permute(x, bases, F.lit("ip"), key).cast("array<string>"), ".")))


def _date(value: Column, key: str) -> Column:
    """Dates are read day first, or month first if only that gives a date.

    Days up to 12 and later ones stay among themselves, so that the new date reads in the same order.
    """
    small, large = DAY_BASES
    parts, first_day = F.split(value, "[-/.]"), F.lit(FIRST_DAY).cast("date")
    iso = value.contains("-")
    day_first = F.try_to_date(F.when(iso, value).otherwise(F.concat_ws("-", parts[2], parts[1], parts[0])), "yyyy-MM-dd")
    month_first = F.try_to_date(F.when(~iso, F.concat_ws("-", parts[2], parts[0], parts[1])), "yyyy-MM-dd")
    day = F.datediff(F.coalesce(day_first, month_first), first_day).cast("long")

    def date(d: Column) -> Column:
        return F.date_add(first_day, d.cast("int"))

    def step(d: Column) -> Column:
        era, place = F.floor(d / DAYS), F.pmod(d, F.lit(DAYS))
        new = permute(F.array(F.floor(place / large), place % large), F.array(*(F.lit(b).cast("long") for b in DAY_BASES)),
                      F.lit("date"), key)
        return let(new, lambda x: era * DAYS + x[0] * large + x[1])

    def moved(d: Column) -> Column:
        def suits(x: Column, late: Column) -> Column:
            return date(x).between(*(F.lit(day).cast("date") for day in CALENDAR)) & ((F.dayofmonth(date(x)) > 12) == late)

        new = let(F.dayofmonth(date(d)) > 12, lambda late: F.aggregate(
            F.sequence(F.lit(1), F.lit(DATE_STEPS)), step(d), lambda x, _: F.when(suits(x, late), x).otherwise(step(x))))
        sign = F.substr(value, F.lit(3), F.lit(1))
        return F.when(d.isNotNull(), let(date(new), lambda x: F.when(iso, F.date_format(x, "yyyy-MM-dd")).otherwise(
            F.replace(F.when(day_first.isNotNull(), F.date_format(x, "dd/MM/yyyy"))
                      .otherwise(F.date_format(x, "MM/dd/yyyy")), F.lit("/"), sign))))

    assert small * large == DAYS
    return let(day, moved)


def _email(value: Column, key: str) -> Column:
    """All but the top-level domain, in small letters, as addresses ignore case."""
    end = F.regexp_extract(value, r"\.[^.]*$", 0)
    return let(end, lambda e: F.concat(_permute_text(
        F.lower(F.substr(value, F.lit(1), F.length(value) - F.length(e))), "email", key, _letters_and_digits), e))


def _secret(value: Column, key: str) -> Column:
    """The name of the setting, or the key's fixed beginning, stays."""
    name = F.regexp_extract(value, r"^(?:AKIA(?=[0-9A-Z]{16}$)|[\w-]+[\"']?\s*[=:]\s*[\"']?(?:AKIA(?=[0-9A-Z]{16}$))?)", 0)
    return let(name, lambda n: let(F.substr(value, F.length(n) + 1), lambda s: F.concat(n, F.when(
        s.rlike("^[0-9a-f]+$"), _permute_text(s, "secret", key, _hex_digits))
        .otherwise(_permute_text(s, "secret", key, _letters_and_digits)))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or null if the value fails its check."""
    of = {"secret": _secret, "email": _email, "ip": _ip, "date": _date, "card": _card, "phone": _phone,
          "ssn": _social_security, "iban": _iban}
    checked = [F.when(value.rlike(f"^(?:{pattern})$"), F.struct(of[kind](value, key).alias("new")))
               for kind, pattern in KINDS.items()]
    return F.coalesce(*checked)["new"]


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with all personal values of ``text_col`` replaced by pseudonyms.

    ``key`` decides the pseudonyms; keep it secret and use one key for all runs whose
    values shall stay linked. Values that fail their check stay as they are, and so do
    null and empty texts. ``count_col`` adds the number of values replaced.
    """
    text = F.col(text_col)

    def replaced(found: Column) -> Column:
        new = F.transform(found, lambda v: pseudonym(v, key))
        gaps = F.split(text, ANY, -1)
        return let(new, lambda n: F.struct(
            F.array_join(F.transform(gaps, lambda gap, i: F.concat(
                gap, F.coalesce(F.get(n, i), F.get(found, i), F.lit("")))), "").alias("text"),
            F.size(F.filter(n, lambda v: v.isNotNull())).alias("count")))

    unchanged = F.struct(text.alias("text"), F.lit(0).alias("count"))
    # Every value but an access key of letters holds one of these signs; most texts without are settled by this glance.
    result = F.when(text.rlike("[0-9@=:]|AKIA"), let(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, replaced(found)).otherwise(unchanged))).otherwise(unchanged)
    out = docs.withColumn("__new", result)
    columns = [F.col("__new.text").alias(text_col) if c == text_col else F.col(c) for c in docs.columns if c != count_col]
    return out.select(*columns, *([F.col("__new.count").alias(count_col)] if count_col else []))
