"""Reference data for personal names in the Latin, Cyrillic and Greek scripts, and for street names."""

import unicodedata

# The (consonants, vowels) used to generate pronounceable words in each script.
SCRIPTS = {
    "LATIN": ("bcdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстфхш", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφχ", "αεηιο"),
}

# Common given names by script and gender. A name is only replaced by another from the same group.
GIVEN_NAMES = {
    ("LATIN", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah "
        "Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary "
        "Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan"
    ).split(),
    ("LATIN", "male"): (
        "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David Edward François George Hans "
        "Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel "
        "Nicolas Oliver Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "CYRILLIC",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("GREEK", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "GREEK",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that precede a family name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra господин госпожа κυρία κύριος"
).split()

# Gendered suffixes of family names. The suffix is preserved and only the stem is replaced.
GENDER_ENDINGS = (
    "ев ева ин ина ов ова ская ский άκη άκης ίδης ίδου ος οπούλου όπουλος ου".split()
)

# Street types: English ones follow the name, French and Spanish ones precede it, German ones are suffixes.
ENGLISH_STREETS = "Ave Avenue Blvd Boulevard Lane Rd Road Street Terrace".split()
FRENCH_STREETS = "allée avenue boulevard chemin impasse quai rue".split()
SPANISH_STREETS = "Avenida Calle Camino Paseo Plaza".split()
GERMAN_STREETS = "allee gasse platz str strasse straße weg".split()
STREET_PARTICLES = "de del des du la las le los".split()
STREET_WORDS = frozenset(
    map(
        str.lower,
        [
            *ENGLISH_STREETS,
            *FRENCH_STREETS,
            *SPANISH_STREETS,
            *GERMAN_STREETS,
            *STREET_PARTICLES,
        ],
    )
)


def get_unicode_script(letter: str) -> str:
    """Return a letter's script, taken from the first word of its Unicode name."""
    return unicodedata.name(letter, "LATIN").split()[0]
