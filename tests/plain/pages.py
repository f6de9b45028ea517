"""Reference page extraction using a full element tree built with the standard HTML parser."""

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from forecourt.schema import SOURCE_LABELS
from tests.plain.store import replay_runs
from tests.support import table


class _HTMLTreeParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.root = Element("page")
        self.open = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open[-1], tag, {k: v or "" for k, v in reversed(attrs)}
        )
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "#text").text = data


def parse_html(html: str) -> Element:
    return _HTMLTreeParser(html).root


def text(element) -> str:
    return "".join(element.itertext())


def _find_div_by_test_id(parent, test_id):
    return parent.find(f".//div[@data-testid='{test_id}']")


def extract_links(html: str) -> list[str] | None:
    results = _find_div_by_test_id(parse_html(html), "search-results")
    if results is None:
        return None
    cards = [
        a
        for a in results.iter("article")
        if "featured-dealer" not in a.get("data-testid", "")
    ]
    sections = [section for card in cards for section in card.findall(".//section")[:1]]
    return [
        a.get("href")
        for section in sections
        for a in section.findall(".//a[@href]")[:1]
    ]


def parse_pagination(html: str) -> tuple[int, str]:
    root = parse_html(html)
    button = root.find(".//li[@title='Go to next Page']")
    if button is None:
        return 1, "absent"
    items = next(parent for parent in root.iter() if button in list(parent)).findall(
        "li"
    )
    label = (
        text(items[items.index(button) - 1]).strip() if items[0] is not button else ""
    )
    if label.isascii() and label.isdigit() and int(label) < 2**31:
        return int(label), "read"
    return 1, "unreadable"


def extract_fields(html: str) -> dict:
    root = parse_html(html)

    def get_first_text(elements, default=None):
        return next((text(e).strip() for e in elements if e is not None), default)

    def find_by_class_prefix(tag, prefix):
        return [
            e
            for e in root.iter(tag)
            if f" {prefix}" in " " + " ".join(e.get("class", "").split())
        ]

    map_links = [
        e
        for e in root.iter()
        if e.get("href", "").startswith("https://maps.example/search/")
    ]
    wrapper = _find_div_by_test_id(root, "textWrapper")
    return {
        "title": get_first_text(find_by_class_prefix("h1", "offer-title")),
        "price_raw": get_first_text(
            find_by_class_prefix("span", "offer-price__number")
        ),
        "currency": get_first_text(
            find_by_class_prefix("span", "offer-price__currency")
        ),
        "price_details": get_first_text(
            [_find_div_by_test_id(root, "small-price-evaluation-indicator")]
        ),
        "location": get_first_text(map_links, "Nieznana"),
        "description": (
            None
            if wrapper is None
            else "\n".join(text(p).strip() for p in wrapper.iter("p"))
        ),
    }


def extract_attributes(html: str) -> dict:
    root = parse_html(html)
    fields = extract_fields(html)
    attributes = {}

    def add_fields(*names):
        attributes.update(
            {SOURCE_LABELS[n]: fields[n] for n in names if fields[n] is not None}
        )

    def extract_section_texts(section, xpath):
        section = _find_div_by_test_id(root, section)
        elements = [] if section is None else section.findall(xpath)
        return [[text(p) for p in element.iter("p")] for element in elements]

    add_fields("title", "price_raw", "currency", "price_details")
    details = extract_section_texts(
        "main-details-section", ".//div[@data-testid='detail']"
    )
    if all(len(texts) >= 2 for texts in details):
        attributes.update(texts[:2] for texts in details)
    add_fields("description")
    for texts in extract_section_texts("basic_information", ".//div[@data-testid]"):
        if len(texts) == 2:
            attributes[texts[0].strip()] = texts[1].strip()
    add_fields("location")
    return attributes


def parse_offer_record(html: str) -> dict:
    attributes = extract_attributes(html)
    return {name: attributes.get(label) for name, label in SOURCE_LABELS.items()}


def filter_successful_fetches(fetches: list[dict]) -> list[dict]:
    return [
        f
        for f in fetches
        if f["html"] is not None and 200 <= (f["http_status"] or 0) < 300
    ]


def latest(fetches: list[dict]) -> dict[str, dict]:
    return {
        f["url"]: f
        for f in sorted(
            filter_successful_fetches(fetches),
            key=lambda f: (f["fetched_at"], f["fetch_id"]),
        )
    }


def build_crawls(data_dir: str) -> list[dict]:
    """Return the requested crawls in run order with their ``pages``, ``urls`` and completeness."""
    html_by_url = {
        url: fetch["html"]
        for url, fetch in latest(table(data_dir, "result_pages")).items()
    }
    crawls = []
    for crawl in sorted(
        table(data_dir, "crawl_searches"), key=lambda c: (c["run_ts"], c["crawl_id"])
    ):
        start_html = html_by_url.get(crawl["search_url"], "")
        page_count, pagination_status = parse_pagination(start_html)
        base_url = crawl["search_url"].partition("&page=")[0].partition("?page=")[0]
        page_urls = [
            f"{base_url}{'&' if '?' in base_url else '?'}page={n + 1}"
            for n in range(page_count)
        ]
        links_per_page = [
            extract_links(html_by_url.get(page_url, "")) for page_url in page_urls
        ]
        start_ok = (
            extract_links(start_html) is not None and pagination_status != "unreadable"
        )
        crawls.append(
            crawl
            | {
                "pages": list(zip(page_urls, links_per_page, strict=True)),
                "urls": [url for links in links_per_page for url in links or []],
                "start_ok": start_ok,
                "pages_expected": page_count,
                "pages_read": page_count - links_per_page.count(None),
                "is_complete": start_ok and None not in links_per_page,
            }
        )
    return crawls


def update(data_dir: str) -> tuple[list[dict], list[dict]]:
    records = {
        url: parse_offer_record(f["html"])
        for url, f in latest(table(data_dir, "offer_pages")).items()
    }
    return replay_runs(
        table(data_dir, "offers"),
        build_crawls(data_dir),
        lambda run, url: records.get(url),
    )
