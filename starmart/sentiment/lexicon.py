"""A small hand-curated English and Portuguese lexicon, used when the input provides none."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.literal import create_literal_df
from starmart.sources.schemas import SOURCES

# Common positive and negative words, grouped by polarity.
_ENGLISH_WORDS = {
    "1.00": "best excellent flawless outstanding perfect superb wonderful",
    "0.80": "amazing awesome beautiful brilliant delighted fantastic great love loved splendid",
    "0.60": "good happy lovely nice pleased recommend recommended satisfied",
    "0.40": "better comfortable durable easy fine handy helpful neat reliable sturdy useful worth",
    "0.20": "acceptable affordable decent fair fast okay prompt quick",
    "-0.20": "confusing expensive mediocre noisy pricey",
    "-0.40": "delayed dented dirty flimsy late missing poor scratched slow uncomfortable worse",
    "-0.60": "bad broken cracked damaged defective fake faulty rude unhappy wrong",
    "-0.80": "disappointed disappointing hate hated junk unacceptable useless",
    "-1.00": "awful dreadful horrible scam terrible worst",
}
# Portuguese adjectives in the masculine singular; the other forms are derived.
_PORTUGUESE_ADJECTIVES = {
    "1.00": "excelente impecável maravilhoso perfeito sensacional",
    "0.80": "fantástico incrível lindo ótimo",
    "0.60": "bonito caprichado contente satisfeito",
    "0.40": "confiável confortável eficiente prático resistente",
    "0.20": "barato correto firme honesto pontual rápido",
    "-0.20": "barulhento caro confuso",
    "-0.40": "amassado atrasado demorado fraco incompleto lento riscado sujo torto",
    "-0.60": "danificado defeituoso errado falso insatisfeito quebrado ruim",
    "-0.80": "decepcionado decepcionante inaceitável",
    "-1.00": "horrível horroroso medonho péssimo terrível",
}
# Portuguese verbs, nouns and irregular adjectives, used as is without further inflection.
_PORTUGUESE_OTHER = {
    "0.80": "adorei amei parabéns",
    "0.60": "boa boas bom bons gostei recomendo",
    "-0.40": "atraso atrasou demorou faltou frágeis frágil",
    "-0.60": "defeito quebrou",
    "-0.80": "decepção detestei inútil odiei",
}
_INTENSIFIERS = (
    "absolutely extremely really so super too very bastante bem extremamente muito tão"
)
# "t" matches contractions such as "isn't" and "wasn't", which the tokenizer splits on non-letters.
_NEGATORS = "hardly never not t jamais nada não nem nunca"


def load_builtin_lexicon(spark: SparkSession) -> DataFrame:
    """Return the built-in lexicon as a DataFrame of ``(word, word_class, polarity)``."""
    polarities = _parse_polarities(_ENGLISH_WORDS) | _parse_polarities(
        _PORTUGUESE_OTHER
    )
    for adjective, polarity in _parse_polarities(_PORTUGUESE_ADJECTIVES).items():
        polarities |= dict.fromkeys(_inflect_adjective(adjective), polarity)
    entries = [
        *[(word, "polar", polarity) for word, polarity in polarities.items()],
        *[(word, "intensifier", None) for word in _INTENSIFIERS.split()],
        *[(word, "negator", None) for word in _NEGATORS.split()],
    ]
    return create_literal_df(spark, entries, SOURCES["sentiment_lexicon"].stored_schema)


def _parse_polarities(groups: dict[str, str]) -> dict[str, Decimal]:
    return {
        word: Decimal(polarity)
        for polarity, words in groups.items()
        for word in words.split()
    }


def _inflect_adjective(adjective: str) -> list[str]:
    """Return all gender and number inflections of a regular Portuguese adjective."""
    stem, ending = adjective[:-1], adjective[-1]
    suffixes = {"o": ("o", "a", "os", "as"), "l": ("l", "is"), "m": ("m", "ns")}
    return [stem + suffix for suffix in suffixes.get(ending, (ending, ending + "s"))]
