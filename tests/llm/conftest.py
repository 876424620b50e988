import pytest

from rosterline.llm import exchange


@pytest.fixture(params=["direct", "relayed"])
def route(request, monkeypatch) -> str:
    """Run the test with direct key routing and with the relayed routing for very large corpora."""
    if request.param == "relayed":
        monkeypatch.setattr(exchange, "MOST_DIRECT_OWNERS", 0)
    return request.param
