"""Extract the main text of web pages by diffing each against the page with the nearest URL on the same host."""

from careloop.llm.pages.differencing import extract_main_text

__all__ = ["extract_main_text"]
