"""Game constants: unit grades, prices, experiment settings and churn thresholds."""

# Placeholder account ID shared by all devices before sign-in.
GUEST_ACCOUNT = "U000000"

# Unit grades from common to rare, and the grades eligible for a pickup.
GRADES = ("N", "R", "SR", "SSR")
PICKUP_GRADES = ("SR", "SSR")
MIN_PICKUP_CANDIDATES = 50

# List price per draw in gems, and the draw type that pickups apply to.
DRAW_COSTS = {"normal": 100, "premium": 300, "event": 200}
PICKUP_DRAW_TYPE = "event"

# The shop's price points.
PRICES = (990, 1900, 4900, 9900, 29900, 49900, 99900)

# Arms of the reward A/B test, and the reward amount that identifies the treatment arm.
CONTROL_ARM = "A"
TREATED_ARM = "B"
TREATED_REWARD = 1500

# A player has churned after more than this many days without activity.
CHURN_DAYS = 14

# Minimum churn scores for the high and medium risk tiers.
HIGH_RISK = 0.7
MEDIUM_RISK = 0.4

# Heuristics for peak and average concurrent players, as a percentage of daily logins.
PEAK_ONLINE_PCT = 12
AVERAGE_ONLINE_PCT = 6

# Random seed for all splits, samples and permutations.
SEED = 42
