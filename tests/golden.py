"""Golden dataset: a small synthetic delivery and its hand-computed warehouse rows."""

DELIVERY_FILES = {
    "countries.csv": 'AA,Alphaland\nBB,"Beta, Republic of"\nCC,Gammaland\n',
    "states.csv": "N1,North\nS1,South\n",
    "stations.csv": (
        "AA000000001,10.5,-20.25,100.0,N1,HILL TOP,GSN,HCN,00123\n"
        'AA000000002,-33.75,151.125,,,"BAY ""EAST""",,,\n'
        "BB000000001,60.1234,24.5,-999.9,,LAKE,,,\n"
    ),
    "inventory.csv": """\
AA000000001,10.5,-20.25,TMAX,1763,2021
AA000000001,10.5,-20.25,TMIN,1763,2021
BB000000001,60.1234,24.5,PRCP,2020,2020
ZZ000000009,0.0,0.0,TMAX,2020,2020
""",
    "1763.csv": """\
AA000000001,17630101,TMAX,-36,,,E,
AA000000001,17630101,TMIN,-51,,,E,
""",
    "2020.csv": """\
AA000000001,20200101,TMIN,-50,,,S,0700
AA000000001,20200101,TMAX,70,,,S,0700
AA000000001,20200101,TAVG,5,H,,S,
AA000000001,20200102,TMIN,-8,,,S,
AA000000001,20200102,TMAX,5,,,S,
AA000000001,20200103,TMIN,10,,,S,
AA000000001,20200104,TMAX,20,,,S,
AA000000001,20200105,TAVG,15,,,S,
AA000000001,20200106,TMIN,10,,,S,
AA000000001,20200106,TAVG,14,,,S,
AA000000001,20200107,TMAX,20,,,S,
AA000000001,20200107,TAVG,14,,,S,
AA000000002,20200229,TMIN,1,,,S,
AA000000002,20200229,TMIN,4,,,S,
AA000000002,20200229,TMAX,9,,,S,
AA000000002,20200301,TMIN,3,,,S,
AA000000002,20200301,TMAX,999,,X,S,
AA000000002,20200302,PRCP,12,,,S,
AA000000002,20200303,TMAX,30,,"",S,
BB000000001,20191231,TAVG,7,,,S,
BB000000001,20200101,TMIN,30,,,S,
BB000000001,20200101,TMAX,10,,,S,
ZZ000000009,20200101,TMAX,1,,,S,
""",
}

# id, station key, year, date, tmin, tmax, tavg
EXPECTED_FACTS = [
    (1, 1, "1763", 17630101, -51, -36, -43),
    (2, 3, "2020", 20191231, 7, 7, 7),
    (3, 1, "2020", 20200101, -50, 70, 5),
    (4, 3, "2020", 20200101, 30, 10, 20),
    (5, 1, "2020", 20200102, -8, 5, -1),
    (6, 1, "2020", 20200103, 10, 10, 10),
    (7, 1, "2020", 20200104, 20, 20, 20),
    (8, 1, "2020", 20200105, 15, 15, 15),
    (9, 1, "2020", 20200106, 10, 14, 14),
    (10, 1, "2020", 20200107, 14, 20, 14),
    (11, 2, "2020", 20200229, 4, 9, 6),
    (12, 2, "2020", 20200301, 3, 3, 3),
]


def make_delivery_with_line(file_name, line):
    """Return the golden delivery files with `line` appended to `file_name`."""
    return DELIVERY_FILES | {file_name: DELIVERY_FILES.get(file_name, "") + line + "\n"}
