"""Stop words removed from post text and from topic terms.

English: NLTK's English stop words, leaving out the forms with an apostrophe,
which no token can contain because apostrophes split tokens.

Spanish: NLTK's Spanish stop words, the 313 words of the Snowball list:
function words, listed below, and the forms of four auxiliary verbs, built
from their stems and endings.  Nothing is read from Spark, so the lists are
the same with and without a session.
"""

from __future__ import annotations

ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves "
    "he him his himself she her hers herself it its itself they them their "
    "theirs themselves what which who whom this that these those am is are was "
    "were be been being have has had having do does did doing a an the and but "
    "if or because as until while of at by for with about against between into "
    "through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both "
    "each few more most other some such no nor not only own same so than too "
    "very s t can will just don should now d ll m o re ve y ain aren couldn "
    "didn doesn hadn hasn haven isn ma mightn mustn needn shan shouldn wasn "
    "weren won wouldn"
).split()

#: The Spanish list's words other than auxiliary verb forms.
SPANISH_FUNCTION_WORDS = (
    "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o este sí "
    "porque esta entre cuando muy sin sobre también me hasta hay donde quien desde todo nos durante todos "
    "uno les ni contra otros ese eso ante ellos e esto mí antes algunos qué unos yo otro otras otra él "
    "tanto esa estos mucho quienes nada muchos cual poco ella estar estas algunas algo nosotros mi mis tú "
    "te ti tu tus ellas nosotras vosostros vosostras os mío mía míos mías tuyo tuya tuyos tuyas suyo suya "
    "suyos suyas nuestro nuestra nuestros nuestras vuestro vuestra vuestros vuestras esos esas "
).split()

_FUTURE = "é ás á emos éis án ía ías íamos íais ían".split()
_SUBJUNCTIVE = "a as amos áis an".split()
_PAST = "iera ieras iéramos ierais ieran iese ieses iésemos ieseis iesen".split()
_PRETERITE = "e iste o imos isteis ieron".split()
_PARTICIPLE = "o a os as".split()


def _forms(stem: str, endings: list[str]) -> list[str]:
    return [stem + ending for ending in endings]


def _auxiliary_forms() -> list[str]:
    """Forms of estar, haber, ser and tener (and, as in the Snowball list, a few of sentir)."""
    estar = ("estoy estás está estamos estáis están esté estés estemos estéis estén estando estad".split()
             + _forms("estar", _FUTURE) + _forms("estab", ["a", "as", "ais", "an"]) + ["estábamos"]
             + _forms("estuv", _PRETERITE + _PAST) + _forms("estad", _PARTICIPLE))
    haber = ("he has ha hemos habéis han habiendo".split() + _forms("hay", _SUBJUNCTIVE) + _forms("habr", _FUTURE)
             + _forms("hab", _FUTURE[6:]) + _forms("hub", _PRETERITE + _PAST) + _forms("habid", _PARTICIPLE))
    ser = ("soy eres es somos sois son era eras éramos erais eran fui fuiste fue fuimos fuisteis fueron".split()
           + _forms("se", _SUBJUNCTIVE) + _forms("ser", _FUTURE)
           + _forms("fu", [ending[1:] for ending in _PAST]))
    tener = ("tengo tienes tiene tenemos tenéis tienen teniendo tened".split() + _forms("teng", _SUBJUNCTIVE)
             + _forms("tendr", _FUTURE) + _forms("ten", _FUTURE[6:]) + _forms("tuv", _PRETERITE + _PAST)
             + _forms("tenid", _PARTICIPLE))
    return estar + haber + ser + tener + "sintiendo siente sentid".split() + _forms("sentid", _PARTICIPLE)


def spanish_stop_words() -> tuple[str, ...]:
    return tuple(dict.fromkeys(SPANISH_FUNCTION_WORDS + _auxiliary_forms()))


def default_stop_words() -> tuple[str, ...]:
    """Spanish then English stop words, without repeats."""
    return tuple(dict.fromkeys(spanish_stop_words() + tuple(ENGLISH_STOP_WORDS)))
