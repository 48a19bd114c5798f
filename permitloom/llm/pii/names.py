"""Lower-case reference data for detecting and generating personal names."""

FEMALE = "female_name"
MALE = "male_name"
FAMILY = "family_name"
NAME_KINDS = (FEMALE, MALE, FAMILY)

# Common given names by script and gender, excluding those that are also ordinary words.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """alice amélie anna barbara camille carmen claire elena elizabeth emily emma
        fatima hannah isabel jane jennifer julia katharina lakshmi laura linda lucía maria marie
        mary monika nathalie olivia priya sarah sofia sophie susan ursula""".split(),
    (
        "LATIN",
        MALE,
    ): """ahmed alejandro andreas antonio carlos daniel david françois george hans
        jacques james javier john josé joseph juan jürgen klaus luis michael miguel nicolas pablo
        paul peter philippe pierre rajesh richard robert stefan thomas william""".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "анна дарья елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    ("GREEK", FEMALE): "αικατερίνη βασιλική δήμητρα ειρήνη ελένη μαρία σοφία".split(),
    ("GREEK", MALE): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
}
GENDER_OF_GIVEN_NAME = {
    name: kind for (_, kind), names in GIVEN_NAMES.items() for name in names
}

# Honorifics, keyed by the gender (if any) they imply for the first name that follows.
TITLES = {
    FEMALE: "doña frau madame miss mlle mme mrs ms señora sra госпожа κυρία".split(),
    MALE: "herr herrn monsieur mr señor sr господин κύριος".split(),
    None: "dr prof".split(),
}
GENDER_OF_TITLE = {title: kind for kind, titles in TITLES.items() for title in titles}

# Gendered family name suffixes, which are preserved when a name is replaced.
FAMILY_NAME_SUFFIXES = "ов ова ев ева ин ина ский ская ος ου ης ας".split()

# Consonants, vowels and gendered suffixes for generating synthetic names.
SYLLABLES = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бгдзклмпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρτφ", "αειο"),
}
GIVEN_NAME_SUFFIXES = {
    "LATIN": {FEMALE: "ina", MALE: "o"},
    "CYRILLIC": {FEMALE: "ия", MALE: "ий"},
    "GREEK": {FEMALE: "ία", MALE: "ος"},
}
