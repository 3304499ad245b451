"""Direct CSV readers: the port index keeps whitespace cells; daily files parse like landing lines."""

from __future__ import annotations

import os
import tempfile

from keelson.operators.ports import prepare_ports
from keelson.sources.csv_files import normalised_name, read_ais_csv, read_ports_csv


def test_read_ports_csv_keeps_whitespace(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "ports.csv")
    # A made-up port index in the delivered layout.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("World Port Index Number,Main Port Name,Latitude,Longitude,Harbor Size\n")
        fh.write('1,"PORT ""A"", NORTH",10.5,20.25, \n')
        fh.write("2,PORT B,-1.0,179.99,Small\n")
        fh.write("3,PORT C,NA,,Large\n")
    rows = {r["port_number"]: r for r in read_ports_csv(spark, path).collect()}
    assert rows[1]["main_port_name"] == 'PORT "A", NORTH'
    assert rows[1]["harbor_size"] == " " and rows[1]["latitude"] == 10.5
    assert rows[3]["latitude"] is None and rows[3]["longitude"] is None
    prepared = {r["port_number"]: r["harbor_size"] for r in prepare_ports(read_ports_csv(spark, path)).collect()}
    assert prepared == {1: None, 2: "Small", 3: "Large"}


def test_read_ais_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(folder, "AIS_2024_01_15"))
    header = "MMSI,BaseDateTime,LAT,LON,SOG,COG,Heading,VesselName,IMO,CallSign,VesselType,Status,Length,Width,Draft,Cargo,TransceiverClass"
    # A made-up daily file.
    with open(os.path.join(folder, "AIS_2024_01_15", "AIS_2024_01_15.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n366000001,2024-01-15T00:00:01,1,2,3,4,5,N,IMO1,C,70.0,1,1,1,1,1,A\n")
    got = read_ais_csv(spark, folder).collect()
    assert len(got) == 1 and got[0]["VesselType"] == 70 and str(got[0]["ais_date"]) == "2024-01-15"


def test_normalised_name():
    assert normalised_name("Main Port Name") == "main_port_name"
    assert normalised_name(" Harbor Size ") == "harbor_size"
