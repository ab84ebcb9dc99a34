"""Generic DataFrame operators, independent of the event schema, used by reports and analyses."""
