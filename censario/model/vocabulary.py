"""Labels and codes shared by the statistics service and the warehouse."""

# Sex labels used by every feed. "Total" is published separately, not derived from the others.
MEN = "Homes"
WOMEN = "Mulleres"
TOTAL = "Total"
SEXES = (MEN, WOMEN, TOTAL)

# Five-year age bands from "0-4" to "80-84", then an open-ended band; BAND_AGES are lower bounds.
BAND_YEARS = 5
BAND_AGES = tuple(range(0, 90, BAND_YEARS))
AGE_BANDS = (*(f"{age}-{age + BAND_YEARS - 1}" for age in BAND_AGES[:-1]), "85 e máis")

# Age ranges for the standard demographic indicators.
YOUNG_AGES = range(0, 15)
WORKING_AGES = range(15, 65)
ELDERLY_AGES = range(65, 90)
FERTILE_AGES = range(15, 50)

# Birthplaces, from nearest to farthest.
BORN_LOCALLY = "Mesmo concello"
BORN_ABROAD = "Estranxeiro"
BIRTHPLACES = (BORN_LOCALLY, "Mesma provincia", "Resto do país", BORN_ABROAD)

# Years used to seed the calendar dimension of a new warehouse.
CALENDAR_YEARS = range(2002, 2026)

# Month numbers with their Spanish and Galician names.
MONTH_NAMES = (
    (1, "Enero", "Xaneiro"),
    (2, "Febrero", "Febreiro"),
    (3, "Marzo", "Marzo"),
    (4, "Abril", "Abril"),
    (5, "Mayo", "Maio"),
    (6, "Junio", "Xuño"),
    (7, "Julio", "Xullo"),
    (8, "Agosto", "Agosto"),
    (9, "Septiembre", "Setembro"),
    (10, "Octubre", "Outubro"),
    (11, "Noviembre", "Novembro"),
    (12, "Diciembre", "Decembro"),
)
