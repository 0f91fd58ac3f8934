"""Text helpers for typed input and update classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bot's reply-keyboard labels, exactly as the buttons send them.
MENU_BUTTONS = [
    "🏙 Обрати місто",
    "📝 Здати квартиру",
    "📢 Підписатися на канал",
    "✅ Перевірити підписку",
    "ℹ️ Допомога",
]
CHOOSE_CITY_BUTTON, RENT_OUT_BUTTON, SUBSCRIBE_BUTTON, CHECK_BUTTON, HELP_BUTTON = MENU_BUTTONS

# Code points with the Unicode White_Space property: U+0009..U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F,
# U+3000. U+200B (zero-width space) is deliberately absent: it is not white space.
WHITE_SPACE = ("\u0009\u000A\u000B\u000C\u000D\u0020\u0085\u00A0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200A"
               "\u2028\u2029\u202F\u205F\u3000")
# The same set as a regex class in RE2 syntax, for SQL run on engines using RE2.
WS_RE2 = ("[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
          "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Python's ``strip``).

    ``btrim`` with the character set scans inwards from both ends only, which
    matters for long chatter texts.
    """
    return F.btrim(col, F.lit(WHITE_SPACE))


def search_key(col: Column) -> Column:
    """The lookup key of typed text: stripped, then lower-cased (Unicode)."""
    return F.lower(strip_white_space(col))


def is_start_command(text: Column) -> Column:
    """``/start`` alone or with a payload; case-sensitive."""
    return (text == "/start") | text.startswith("/start ")


def is_city_request(kind: Column, text: Column) -> Column:
    """A free-typed message: not a command and not a menu button."""
    return ((kind == "message") & text.isNotNull() & ~text.startswith("/")
            & ~text.isin(MENU_BUTTONS))


def is_throttled_message(kind: Column, text: Column) -> Column:
    """Messages the anti-spam rule sees: everything but commands, except /start."""
    return (kind == "message") & (
        text.isNull() | ~text.startswith("/") | is_start_command(text))
