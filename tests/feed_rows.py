"""Made-up feed lines for tests."""


def feed_line(event_time, reason="Other", area="Bronx", company="Acme", delay="10"):
    """A feed line with the five read positions filled and the others empty."""
    return f";;;;;{reason};;{event_time};;{area};{company};{delay}"
