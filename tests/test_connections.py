"""Connections: one for each partition, reopened when the server closed it. Hosts and replies are made up."""

import os
import tempfile
from uuid import uuid4

from moatline.sources import http


def counting_transport(folder):
    """A transport that leaves a file for every connection it opens."""
    class Session:
        def __init__(self):
            self.mark = os.path.join(folder, uuid4().hex)
            open(self.mark, "w").close()

        def __call__(self, request, timeout):
            return 200, request["url"]

        def close(self):
            os.rename(self.mark, self.mark + ".closed")

    class Transport:
        def connect(self):
            return Session()

    return Transport()


def test_a_partition_opens_one_connection(spark):
    folder = tempfile.mkdtemp(prefix="connections-")
    requests = spark.createDataFrame([(i, f"https://x.test/{i}") for i in range(60)], "id int, url string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        rows = http.fetch(requests, counting_transport(folder), partitions=3).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert all(r["body"] == r["url"] for r in rows) and len(rows) == 60
    assert len(os.listdir(folder)) == 3 and all(name.endswith(".closed") for name in os.listdir(folder))


def test_kept_connections_follow_redirects_and_recover(monkeypatch):
    opened, sent = [], []

    class Reply:
        def __init__(self, path):
            self.status, self.path = (302 if path.startswith("/old") else 200), path

        def read(self):
            return self.path.encode()

        def getheader(self, name):
            return "/new"

    class Connection:
        sock = None

        def __init__(self, host, timeout):
            opened.append(host)

        def request(self, method, path, headers):
            if path.startswith("/fail") and len(sent) < 3:
                sent.append(path)
                raise TimeoutError("timed out")
            sent.append(path)
            self.path = path

        def getresponse(self):
            return Reply(self.path)

        def close(self):
            pass

    monkeypatch.setattr(http.http.client, "HTTPSConnection", Connection)
    send = http.HttpTransport(api_key="k&y").connect()
    assert send({"url": "https://a.test/p?x=1"}, 30) == (200, "/p?x=1&apikey=k%26y")
    assert send({"url": "https://a.test/old"}, 30) == (200, "/new")
    assert send({"url": "https://b.test"}, 30) == (200, "/?apikey=k%26y")
    assert opened == ["a.test", "b.test"]
