"""Key columns, cohort labels and time units shared by all layers."""

POOL_KEY = ("chain_name", "pool_address")
LP_KEY = (*POOL_KEY, "owner")
POSITION = (*LP_KEY, "tick_lower", "tick_upper")
BLOCK_KEY = ("chain_name", "block_height")
LOG_KEY = ("chain_name", "transaction_hash", "log_index")
CHAIN_ORDER = ("block_number", "transaction_index", "log_index")

PRE_CAMPAIGN = "pre_campaign"
DURING_CAMPAIGN = "during_campaign"
POST_CAMPAIGN = "post_campaign"
COHORTS = (PRE_CAMPAIGN, DURING_CAMPAIGN, POST_CAMPAIGN)
CAMPAIGN_COHORTS = (DURING_CAMPAIGN, POST_CAMPAIGN)

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Valid event timestamps are Unix seconds from the epoch up to this bound (2101-01-01 00:00:00 UTC).
MAX_TIMESTAMP = 4_133_980_800
