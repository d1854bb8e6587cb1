"""Shop-wide constants that jobs take as parameters with these defaults."""

# Public prefix put in front of stored relative image paths.
UPLOAD_BASE_URL = "https://shop.example/uploads/"
# Brand given to products created without one.
DEFAULT_BRAND = "House Label"
# Name given to accounts whose login carries no name.
PLACEHOLDER_NAME = "Customer"
# Order numbers are this prefix plus a number padded to at least four digits.
ORDER_PREFIX = "OR"
# Prefix of product ids this library generates.
PRODUCT_ID_PREFIX = "pr-"
# Catalogue search paging: default and largest page size.
DEFAULT_PAGE_SIZE = 12
MAX_PAGE_SIZE = 60
# Recommendation list lengths.
RELATED_COUNT = 8
LOOK_COUNT = 4
