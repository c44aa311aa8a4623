"""The sound label vocabulary of the annotation export, for the reference SQL
that checks the jobs. Jobs themselves find labels by the ``_presence`` suffix.
"""

# The 14 sound labels of the annotation export, in column order.
SOUND_LABELS = (
    "m1_motor_idle_presence",
    "m2_motor_heavy_presence",
    "m3_motorbike_presence",
    "t1_rock_drill_presence",
    "t2_saw_blade_presence",
    "t3_hammering_presence",
    "a1_siren_presence",
    "a2_car_horn_presence",
    "a3_reverse_beeper_presence",
    "h1_talking_presence",
    "h2_shouting_presence",
    "h3_street_music_presence",
    "d1_dog_bark_presence",
    "w1_wind_chime_presence",
)

FEATURES = tuple(f"mfcc_{i}" for i in range(40))


def sql_list(items, template: str, sep: str = ",\n  ") -> str:
    """Expand ``template`` (with ``{c}``, ``{i}``) over items for SQL text."""
    return sep.join(template.format(c=c, i=i) for i, c in enumerate(items))


def sql_str(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"
