"""Deployment settings and the bot's constants, as job defaults.

Every constant that changes results is a parameter of the job that uses it;
these are the defaults.
"""

# The admin account's external (messenger) id.
ADMIN_TG_ID = 6999999000

# Anti-spam rule: minimum pause between accepted messages, the trailing window
# and the number of accepted messages in it that triggers a ban.
COOLDOWN_SECONDS = 2.0
RATE_WINDOW_SECONDS = 10.0
RATE_THRESHOLD = 5

# Help replies are debounced per user.
HELP_GAP_SECONDS = 5.0

# Channel-membership answers are cached per user.
MEMBERSHIP_TTL_SECONDS = 300.0

# Progress is reported after every this many send results.
PROGRESS_EVERY = 10

# Delivery page size handed to the sender; prefix matches per typed text.
DELIVERY_PAGE_SIZE = 100
PREFIX_MATCHES = 5

# Report date and period of the bundled tables.
REPORT_AS_OF = "2025-06-01 00:00:00"
PERIOD_FIRST_DAY = "2025-03-01"
PERIOD_LAST_DAY = "2025-05-31"
PERIOD_END = "2025-06-01"
