import time

import pytest

from tillbook.llm.main_text import main_text

POEM = "".join(f"<p>short line {i}</p>" for i in range(6))
LINES = " ".join(f"short line {i}" for i in range(6))
NAV = '<nav><a href="/">Home</a></nav>'


@pytest.mark.parametrize("page,text", [
    ("<body><div><h1>Closed</h1><p>The shop is closed today.</p></div></body>", "Closed The shop is closed today."),
    (f"<head><title>T</title></head><body>{NAV}{POEM}</body>", LINES),
    (f"<head><title>T</title></head><body><form action='/'>{NAV}{POEM}<button>Go</button></form></body>", LINES),
    (f"<body><nav><a href='/'>Home</a><div>{POEM}</div></body>", LINES),
    (f"<body>{NAV}<div class='search-page'>{POEM}</div></body>", LINES),
    (f"<body>{NAV}<footer>Imprint</footer></body>", ""),
    ("<p>Seen</p><script>var a = 1", "Seen"),
    ("<p>Seen</p><script>if (a > 1) b", "Seen"),
    ("<p>Seen</p><!-- hidden", "Seen"),
    ("<p>Seen</p><!-- hidden > still", "Seen"),
    ("no markup", "no markup"),
])
def test_short_pages_keep_their_text(page, text):
    assert main_text(page) == text


def test_unclosed_tags_take_linear_time():
    start = time.perf_counter()
    main_text("<p>Text</p>" + "<a x " * 200_000)
    assert time.perf_counter() - start < 5
