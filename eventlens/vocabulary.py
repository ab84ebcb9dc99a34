"""Column, event and platform names used in the app's event log."""

USER_COL = "user_pseudo_id"
TIMESTAMP_COL = "event_timestamp"

# Event names, spelled as the app logs them.
SESSION_START = "session_start"
SEARCH = "search"
VIEW_ITEM = "view_item"
ADD_TO_CART = "add_to_cart"
BEGIN_CHECK = "begin_check"
CHECKOUT_PROGRESS = "checkout_progress"
PURCHASE = "ecommerce_purchase"
BANNER_CLICK = "mt_home_banner_click"
PROMO_CLICK = "mt_home_promo_click"
PRODUCT_CLICK = "mt_home_product_click"
UI_OPERATION = "UIOperation"
LOGIN = "login"
CRASH = "app_exception"

HOME_CLICKS = (BANNER_CLICK, PROMO_CLICK, PRODUCT_CLICK)
CONTENT_EVENTS = (*HOME_CLICKS, UI_OPERATION)
CHECKOUT_STEPS = (VIEW_ITEM, ADD_TO_CART, BEGIN_CHECK, CHECKOUT_PROGRESS, PURCHASE)
SHOPPING_EVENTS = (SESSION_START, SEARCH, *CHECKOUT_STEPS)
REPORTED_ACTIONS = (ADD_TO_CART, BEGIN_CHECK, PURCHASE, SEARCH)

ANDROID = "ANDROID"
IOS = "IOS"
MAIN_PLATFORMS = (ANDROID, IOS)
