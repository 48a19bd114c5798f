"""DuckDB SQL fragments for the field-cleaning rules shared across jobs.

The reference queries define each job's expected results as simply as possible. They are not tuned
for scale and reuse none of the Spark code. The tests compare the two implementations.
"""

# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

KEYWORDS = """[
    'premium fsi', 'units', 'mall', 'theatre building', 'screens', 'dwelling units', 'dwellings',
    'school building', 'hospital', 'college', 'inst', 'kalyana mandapam', 'auditorium',
    'service apartment', 'service apartments']"""

# The sheet columns in table order, and their headers in the same order.
SHEET_COLUMNS = """
    permission_no applicant_name applicant_address company_name email mobile permit_date
    application_date creation_time nature dwelling_info area_name site_address architect_name
    architect_address architect_email architect_mobile reference future_projects brand square_feet
    sales_person""".split()
SHEET_HEADERS = """[
    'Planning Permission No.', 'Applicant Name', 'Applicant Address', 'Company_Name', 'Email ID',
    'Mobile No.', 'Date of permit', 'Date of Application', 'Creation_Time',
    'Nature of Development', 'Dwelling Unit Info', 'Area Name', 'Site Address', 'Architect Name',
    'Architect Address', 'Architect Email', 'Architect Mobile', 'Reference', 'Future_Projects',
    'Which_Brand_Looking_for', 'How_Much_Square_Feet', 'Sales Person']"""


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def is_blank(text: str) -> str:
    """Return SQL that checks whether the text is null, empty or only whitespace."""
    return f"(coalesce({trim(text)}, '') = '')"


def clean(text: str) -> str:
    """Return SQL that trims the text and converts blanks and null tokens to null."""
    return f"if(lower({trim(text)}) IN ('', 'nan', 'none', 'null'), NULL, {trim(text)})"


def area_key(area: str) -> str:
    """Return SQL that normalizes an area name into its lookup key."""
    cleaned = (
        rf"regexp_replace(lower({trim(area)}), '[^\pL\pN_{WHITESPACE_CHARS}]', '', 'g')"
    )
    return f"coalesce(regexp_replace({cleaned}, '[{WHITESPACE_CHARS}]+', ' ', 'g'), '')"


def people(owner: str) -> str:
    """Return SQL that splits a slash-separated owner string into trimmed names."""
    return f"[{trim('person')} FOR person IN string_split({owner}, '/')]"


def territory(owner: str) -> str:
    """Return SQL that normalizes an owner string into a territory name."""
    return f"array_to_string({people(owner)}, ' / ')"


def permit_key(permit_number: str) -> str:
    """Return SQL for the normalized permit number, or null if it has no digits."""
    return f"if(regexp_matches({permit_number}, '[0-9]'), upper({trim(permit_number)}), NULL)"


def mail_key(email: str) -> str:
    """Return SQL for the normalized email address, or null if it lacks an '@' or a '.'."""
    return f"if(contains({email}, '@') AND contains({email}, '.'), lower({trim(email)}), NULL)"


def phone_key(phone: str) -> str:
    """Return SQL for a phone number's last ten digits, or null if too few or all identical."""
    last_digits = rf"right(regexp_replace(regexp_replace({trim(phone)}, '\.0$', ''), '\D', '', 'g'), 10)"
    return f"if(length({last_digits}) = 10 AND {last_digits} <> repeat(left({last_digits}, 1), 10), {last_digits}, NULL)"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def month(timestamp: str) -> str:
    """Return SQL that formats a timestamp's UTC month as YYYY-MM."""
    return f"strftime({to_utc(timestamp)}, '%Y-%m')"


def document(body: str) -> str:
    """Return SQL that parses the body as JSON, yielding null unless it is a single valid object."""
    return f"if(json_type(TRY_CAST({body} AS JSON)) = 'OBJECT', TRY_CAST({body} AS JSON), NULL)"


def json_array_elements(json_expr: str, field: str) -> str:
    """Return SQL for a JSON array field's elements, or an empty list if there is no such array."""
    is_array = f"json_type({json_expr}, '$.{field}') = 'ARRAY'"
    return f"if({is_array}, json_extract({json_expr}, '$.{field}[*]'), [])"


def json_strip_nulls(json_expr: str) -> str:
    """Return SQL that removes null fields from a JSON object."""
    return f"json_merge_patch('{{}}', {json_expr})"
