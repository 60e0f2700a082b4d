"""League constants: box score columns and valuation thresholds."""

# Field goals, threes and free throws made and attempted; rebounds; assists, turnovers, steals and
# blocks; fouls committed and drawn; points.
BOX_SCORE_COUNTS = (
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "reb",
    "ast",
    "tov",
    "stl",
    "blk",
    "pf",
    "pfd",
    "pts",
)

# Win shares, win shares per 48 minutes, value over replacement player and Box Plus-Minus.
SEASON_RATINGS = ("ws", "ws_per_48", "vorp", "bpm")

# Earliest season used to train the projection model.
FIRST_TRAINING_SEASON = "1999-00"

# Game numbers at which season-to-date snapshots are taken for training.
MILESTONE_GAMES = (5, 10, 15, 25, 40, 60, 75)

# Sizes, in games, of the rolling windows that measure recent form.
ROLLING_WINDOW_SIZES = (15, 40)

# Below this many games a season rating is too noisy to train on or to publish.
MIN_GAMES = 20

# Rating of a replacement-level player (one any team could sign), and the number of rotation players.
REPLACEMENT_LEVEL_BPM = -2.0
TEAMS = 30
ROTATION_SPOTS_PER_TEAM = 10

# Values of the contracts table's ``source`` column.
CONTRACT_FEED_SOURCE = "bref_api"
SALARY_LIST_SOURCE = "espn_manual"

# Names under which the two models are registered.
PROJECTOR_MODEL = "bpm-projector"
TREND_MODEL = "bpm-to-cap-trend"
