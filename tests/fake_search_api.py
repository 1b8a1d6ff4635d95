"""A made-up paged search API for testing the Data Source without a network.

Options `fake_total` and `fake_fail` (comma-separated pages, `first` for the
first request) decide what it answers; postings are invented.
"""

import json


class FakeApi:
    def __init__(self, options):
        self.total = int(options.get("fake_total", "0"))
        self.fail = set(options.get("fake_fail", "").split(",")) - {""}
        self.page_size = int(options.get("page_size", "110"))

    def fetch(self, params, page):
        label = "first" if page is None else str(page)
        if label in self.fail:
            return 503, "<html>unavailable</html>"
        start = 0 if page is None else page * self.page_size
        count = max(0, min(self.page_size, self.total - start))
        jobs = [{"id": f"{params['shard']}-{start + i}", "keyword": "Python"} for i in range(count)]
        return 200, json.dumps({"jobs": {"total": str(self.total), "job": jobs}})


def factory(options):
    return FakeApi(options)
