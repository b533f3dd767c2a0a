"""Field alias lists and fixed names shared by the payload and seed readers.

Scraped items name the same value in different ways depending on the scraper
version and endpoint. Each list gives the candidate fields in the order they
are tried; the first usable value wins.
"""

# Dataset kinds and the raw table each one loads into.
RAW_TABLE_BY_KIND = {
    "reviews": "raw_reviews",
    "facilities": "raw_facilities",
    "serp_relevance": "raw_serp_responses",
}
DATASET_KINDS = tuple(RAW_TABLE_BY_KIND)

# Constant recorded as source_system on every raw row: the scraping service.
SOURCE_SYSTEM = "brightdata"

# Review items: candidate fields, in precedence order.
REVIEW_ID_FIELDS = ["review_id", "review_gid", "id"]
REVIEW_FACILITY_ID_FIELDS = [
    "facility_id", "place_id", "fid", "gid",
    "input.facility_id", "input.place_id", "input.fid", "input.gid",
    "input.url", "url",
]
RATING_FIELDS = ["rating", "review_rating"]
REVIEW_TEXT_FIELDS = ["text", "review_text", "review", "comment"]
# review_date is taken whole; timestamp and date are cut to their first 10 characters.
REVIEW_DATE_WHOLE_FIELD = "review_date"
REVIEW_DATE_PREFIX_FIELDS = ["timestamp", "date"]
# Map URL a review scrape recorded for its place: the request input URL, else the item URL.
REVIEW_URL_FIELDS = ["input.url", "url"]

# Facility observations.
FACILITY_ID_FIELDS = ["facility_id", "place_id", "fid", "gid", "url"]
FACILITY_TYPE_FIELDS = ["facility_type", "category", "type"]
FACILITY_NAME_FIELDS = ["facility_name", "name", "title"]
FACILITY_ADDRESS_FIELDS = ["address", "full_address"]
FACILITY_MAP_URL_FIELDS = ["google_map_url", "url", "maps_url"]
FACILITY_FID_FIELDS = ["fid", "place_id", "gid"]
LISTED_REVIEWS_FIELD = "reviews_count"

# SERP responses: where the ranked item array may sit, in precedence order.
SERP_ITEM_ARRAY_PATHS = [
    "response.reviews",
    "response.place.reviews",
    "response.organic",
    "response.results",
    "response.data",
    "response",
]
SERP_FACILITY_ID_FIELDS = [
    "facility_id", "place_id", "fid", "gid",
    "request.facility_id", "url", "request.url",
]
SERP_TEXT_FIELDS = ["text", "review_text", "review", "snippet", "description"]
SERP_AUTHOR_FIELDS = ["author_name", "author", "user.name", "name"]

# Identifiers that name a clinic, used to link aliases of one place.
REVIEW_IDENTIFIER_FIELDS = REVIEW_FACILITY_ID_FIELDS
FACILITY_IDENTIFIER_FIELDS = [
    "facility_id", "place_id", "fid", "gid", "url", "google_map_url", "maps_url",
]
SERP_REQUEST_IDENTIFIER_FIELDS = ["request.facility_id", "request.url"]
SEED_IDENTIFIER_COLUMNS = ["facility_id", "id", "gid", "fid", "google_map_url"]

# Seed lists: header aliases, English and Japanese, in precedence order.
SEED_URL_ALIASES = ["GoogleMap", "google_map_url", "google_map", "web", "url"]
SEED_FACILITY_ID_ALIASES = ["facility_id", "place_id", "施設ID", "id", "gid", "施設GID"]
SEED_SERP_FACILITY_ID_ALIASES = ["facility_id", "place_id", "fid", "gid", "id"]
SEED_FID_ALIASES = ["施設FID", "FID", "fid", "Facility FID", "facility_fid"]
SEED_ADDRESS_ALIASES = ["address", "住所", "prefecture", "都道府県"]
SEED_FLAG_COLUMN = "web"
# A place FID: two hex numbers joined by a colon, matched whole and ignoring case.
FID_PATTERN = r"(?i)^0x[0-9a-f]+:0x[0-9a-f]+$"

# Request URL templates. The FID is inserted as found; the search text is form-encoded.
FID_REVIEW_URL_TEMPLATE = "https://www.google.com/reviews?fid={fid}&sort=qualityScore&hl=ja&brd_json=1"
MAP_SEARCH_URL_TEMPLATE = "https://www.google.com/maps/search/{query}/?hl=ja&gl=jp&brd_json=1"
DEFAULT_SEARCH_QUERY = "歯科医院"

# Request defaults: review look-back in days, review-mode names, rank and audit limits.
DEFAULT_DAYS_BACK = 10
REVIEW_WORKFLOWS = ("reviews", "reviews_sequential", "reviews_recent_relevance")
DEFAULT_RANK_LIMIT = 10
DEFAULT_AUDIT_SAMPLE_LIMIT = 20
DEFAULT_ROWS_PER_BATCH = 500
# Rows of a seed list searched for a FID when no FID column is named.
FID_PROBE_ROWS = 20
