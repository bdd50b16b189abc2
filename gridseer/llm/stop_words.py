"""Common stop words for English, French, German and Spanish."""

_BY_LANGUAGE = {
    "en": """a about after all an and are as at be been but by can each for from had has have he her his how i if in
        is it its not of on or she so that the their then there they this to was we were what when which who will with
        you""",
    "fr": """à au aux avec ce dans de des du elle en est et il je la le les mais ne ou par pas pour que qui se sur un
        une""",
    "de": """als auch auf aus bei das dem den der des die ein eine er es für ich im in ist mit nicht sich sie und von
        war wie zu""",
    "es": "a al como con de del el en es la las le lo los más no o para pero por que se su un una y",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
