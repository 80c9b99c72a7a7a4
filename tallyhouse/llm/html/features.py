"""Compute subtree, sibling, position and hint features for the DOM nodes of a batch of pages."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tallyhouse.llm.html.dom import Page
from tallyhouse.llm.html.hints import BOILERPLATE_HINTS, CueStrength, Hint

# Minimum length in characters for a text run to count as prose. Less than a third of it must be link text.
PROSE_LENGTH = 80
# The prompt text for a form field rarely exceeds this length.
PROMPT_LENGTH = 280

_TEXT_ELEMENT_HINTS = Hint.HEADLINE | Hint.HEADING | Hint.PARAGRAPH | Hint.TABLE
_CUED_NODE_HINTS = (
    Hint.BY_ID
    | Hint.ECHOED
    | Hint.INLINE
    | Hint.CODE
    | Hint.SECTION
    | Hint.ADVERT
    | Hint.COMMENTS
)


class Forest:
    """The nodes of multiple pages, concatenated into flat arrays. Page ``i`` starts at node ``roots[i]``."""

    def __init__(self, pages: list[Page]):
        page_sizes = np.array([len(page.parents) for page in pages], np.int64)
        self.roots = np.cumsum(page_sizes) - page_sizes
        self.root_of = np.repeat(self.roots, page_sizes)
        self.parents, hints, cues, self.tags, self.depths = (
            np.array(
                [value for page in pages for value in getattr(page, name)], np.int64
            )
            for name in ("parents", "hints", "cues", "tags", "depths")
        )
        self.parents += self.root_of
        self.nodes, self.is_text = np.arange(len(self.parents)), np.zeros(
            len(self.parents), bool
        )
        self.own_length, self.own_links, self.own_marks = np.zeros(
            (3, len(self.parents))
        )
        for root, page in zip(self.roots.tolist(), pages):
            for node, parts in page.runs.items():
                text = "".join(parts).strip()
                self.is_text[root + node], self.own_length[root + node] = True, len(
                    text
                )
                self.own_links[root + node] = page.link_lengths[node]
                self.own_marks[root + node] = text.count(".") + text.count(",")
        order = np.argsort(self.depths, kind="stable")
        # Non-root node indices grouped by depth, shallowest first.
        self.levels = np.split(order, np.flatnonzero(np.diff(self.depths[order])) + 1)[
            1:
        ]
        self.length, self.links = self.summed(self.own_length), self.summed(
            self.own_links
        )

        is_wrapper = self._wrappers(hints) | self._last_resorts(hints, cues)
        self.hints = np.where(is_wrapper, hints & ~int(BOILERPLATE_HINTS), hints)
        self.cues = np.where(is_wrapper, 0, cues)

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of each node's flags with those of its ancestors."""
        flags = flags.copy()
        for level in self.levels:
            flags[level] |= flags[self.parents[level]]
        return flags

    @cached_property
    def furnished(self) -> np.ndarray:
        """Mask of subtrees rooted at declared boilerplate, or at a container whose whole name indicates boilerplate."""
        return self.inherited(
            (self.cues == CueStrength.DECLARED)
            | (self.cues == CueStrength.WHOLE_NAME) & self._containers
        )

    @cached_property
    def _containers(self) -> np.ndarray:
        return ~_has_any_hint(self.hints, _TEXT_ELEMENT_HINTS | Hint.INLINE | Hint.CODE)

    def features(self) -> dict[str, np.ndarray]:
        """Return a mapping from feature name to an array with one value per node."""
        hint_features = {
            hint.name.lower(): _has_any_hint(self.hints, hint)
            for hint in ~(BOILERPLATE_HINTS | _CUED_NODE_HINTS | Hint.UNCLOSED)
        }
        inherited_hints = self.inherited(self.hints)
        context_hints = Hint.ARTICLE | Hint.MAIN | Hint.CONTENT | Hint.HEADER
        context_features = {
            f"inside_{hint.name.lower()}": _has_any_hint(inherited_hints, hint)
            for hint in context_hints
        }
        return (
            self._of_subtrees()
            | self._of_siblings()
            | self._of_headlines()
            | self._of_cues()
            | hint_features
            | context_features
        )

    def feature_rows(self) -> np.ndarray:
        return np.stack(list(self.features().values()), axis=1, dtype=np.float32)

    def _wrappers(self, hints: np.ndarray) -> np.ndarray:
        """Flag elements that appear to wrap the article and so are not boilerplate, regardless of their names."""

        def has_descendant_with(hint_mask: Hint) -> np.ndarray:
            return self.summed(_has_any_hint(hints, hint_mask)) > _has_any_hint(
                hints, hint_mask
            )

        page_share = _share(self.length, self.length[self.root_of])
        is_unclosed = _has_any_hint(hints, Hint.UNCLOSED)
        return (
            (page_share > 0.5)
            & (
                has_descendant_with(Hint.HEADLINE | Hint.MAIN)
                | _has_any_hint(hints, Hint.MAIN)
            )
            | ((page_share == 1) | is_unclosed)
            & has_descendant_with(Hint.ARTICLE | Hint.CONTENT)
            | is_unclosed
            & _has_any_hint(hints, Hint.INLINE)
            & has_descendant_with(Hint.PARAGRAPH)
        )

    def _last_resorts(self, hints: np.ndarray, cues: np.ndarray) -> np.ndarray:
        """Flag likely article wrappers as a fallback for pages where applying every boilerplate cue leaves no article.

        Site builders label every section as a widget, and some frameworks wrap the whole page in a form. Such a
        wrapper contains prose, and either has a part named as content or encloses a heading along with other
        boilerplate. The headline may have its own wrapper.
        """
        roots = self.root_of
        content_hints = Hint.ARTICLE | Hint.CONTENT
        is_excluded = _has_any_hint(
            hints, Hint.COMMENTS | Hint.HIDDEN | Hint.NOTICE | Hint.FOOTER
        )
        is_eligible = ~self.inherited(
            is_excluded
            | (cues == CueStrength.DECLARED) & ~_has_any_hint(hints, Hint.FORM)
        )
        in_title = self.inherited(
            _has_any_hint(hints, Hint.HEADLINE | Hint.HEADING | Hint.HEADER)
        )
        body_length = (self.own_length - self.own_links) * ~in_title
        uncued_length = body_length * ~self.inherited(cues > 0)
        content_length = uncued_length * self.inherited(
            _has_any_hint(hints, content_hints | Hint.MAIN)
        )
        has_article = (self.summed(uncued_length) >= PROSE_LENGTH) | (
            self.summed(content_length) > 0
        )

        prose_length = self.summed(body_length * is_eligible)
        is_dominant = 2 * prose_length > prose_length[roots]
        has_content = (
            self.summed(
                _has_any_hint(hints, content_hints) & (prose_length >= PROSE_LENGTH)
            )
            > 0
        )
        is_boilerplate = (
            _has_any_hint(hints, Hint.MENU | Hint.FOOTER | Hint.SIDEBAR) & ~is_dominant
        )
        wraps_page = (
            (self.summed(is_boilerplate) > 0)
            & (self.summed(in_title) > 0)
            & (self.length > 0.9 * self.length[roots])
        )
        is_headline_only = (
            self.summed(
                self.own_length * self.inherited(_has_any_hint(hints, Hint.HEADLINE))
            )
            == self.length
        )
        has_weak_cue = (cues < CueStrength.EVERYDAY_WORD_AS_NAME) & is_eligible
        is_candidate = is_dominant & (prose_length >= PROSE_LENGTH) & (
            has_content | wraps_page
        ) | has_weak_cue & (has_content | is_headline_only)
        is_wrapper = is_candidate & (cues > 0) & ~has_article[roots]
        for level in self.levels:
            is_wrapper[level] |= is_wrapper[self.parents[level]] & (
                self.length[level] == self.length[self.parents[level]]
            )
        return is_wrapper

    def _of_subtrees(self) -> dict[str, np.ndarray]:
        subtree_size = self.summed(np.ones(len(self.nodes)))
        length = self.length
        roots = self.root_of
        is_prose = (self.own_length >= PROSE_LENGTH) & (
            self.own_links * 3 < self.own_length
        )
        # Length of the text that is neither link text nor obvious boilerplate.
        content_length = self.summed(
            (self.own_length - self.own_links) * ~self.furnished
        )
        return {
            "depth": self.depths,
            "position": _share(self.nodes - roots, subtree_size[roots]),
            "text_before": _share(self._before(self.own_length), length[roots]),
            "is_text": self.is_text,
            "length": length,
            "share_of_page": _share(length, length[roots]),
            "share_of_parent": _share(length, length[self.parents]),
            "parent_share_of_page": _share(length, length[roots])[self.parents],
            "share_of_loose_text": _share(content_length, content_length[roots]),
            "parent_share_of_loose_text": _share(content_length, content_length[roots])[
                self.parents
            ],
            "density": length / subtree_size,
            "link_density": _share(self.links, length),
            "page_link_density": _share(self.links, length)[roots],
            "mark_density": _share(self.summed(self.own_marks), length),
            "prose_share": _share(self.summed(self.own_length * is_prose), length),
            "furniture_share": _share(
                self.summed(self.own_length * self.furnished), length
            ),
            "beside_article": self._beside(Hint.ARTICLE),
            "beside_main": self._beside(Hint.MAIN),
        }

    def _beside(self, hint: Hint) -> np.ndarray:
        """Return 0 for nodes that contain or are inside an element with ``hint``, else 1; -1 if the page has none."""
        has_hint = _has_any_hint(self.hints, hint) & ~self.furnished
        subtree_has_hint = self.summed(has_hint) > 0
        return np.where(
            subtree_has_hint[self.root_of],
            ~subtree_has_hint & ~self.inherited(has_hint),
            -1,
        )

    def _of_siblings(self) -> dict[str, np.ndarray]:
        parents = self.parents
        length = self.length
        links = self.links
        has_parent = self.depths > 0
        child_counts = self._among_children(has_parent).astype(np.int64)
        max_child_length = np.zeros(len(parents))
        sibling_index = np.zeros(len(parents))
        prev_sibling = self.nodes.copy()
        np.maximum.at(max_child_length, parents[has_parent], length[has_parent])
        by_parent = np.argsort(np.where(has_parent, parents, -1), kind="stable")[
            len(self.roots) :
        ]
        sibling_index[by_parent] = (
            np.arange(len(by_parent))
            - (np.cumsum(child_counts) - child_counts)[parents[by_parent]]
        )
        prev_sibling[by_parent[1:]] = np.where(
            sibling_index[by_parent[1:]] > 0, by_parent[:-1], by_parent[1:]
        )
        next_link_density = np.full(len(parents), -1.0)
        next_link_density[prev_sibling[sibling_index > 0]] = _share(links, length)[
            sibling_index > 0
        ]
        is_paragraph = _has_any_hint(self.hints, Hint.PARAGRAPH | Hint.CODE)
        return {
            "children": child_counts,
            "siblings": child_counts[parents],
            "place_among_siblings": _share(sibling_index, child_counts[parents] - 1),
            "against_largest_sibling": _share(length, max_child_length[parents]),
            "sibling_link_density": _share(
                links[parents] - links, length[parents] - length
            ),
            "like_previous": (sibling_index > 0)
            & (self.tags == self.tags[prev_sibling]),
            "previous_length": np.where(sibling_index > 0, length[prev_sibling], -1),
            "previous_link_density": np.where(
                sibling_index > 0, _share(links, length)[prev_sibling], -1
            ),
            "next_link_density": next_link_density,
            "sibling_paragraphs": _share(
                self._among_children(is_paragraph), child_counts
            )[parents],
            "parent_is_paragraph": is_paragraph[parents],
            "parent_is_heading": _has_any_hint(
                self.hints, Hint.HEADLINE | Hint.HEADING
            )[parents],
        }

    def _of_headlines(self) -> dict[str, np.ndarray]:
        parents, roots = self.parents, self.root_of
        is_headline = (
            _has_any_hint(self.hints, Hint.HEADLINE)
            & (self.length > 0)
            & ~self.furnished
        )
        contains_headline = self.summed(is_headline) > 0
        # Distance up to the nearest node whose subtree contains a headline, and from there down to the headline.
        steps_up = np.zeros(len(parents))
        steps_down = np.where(is_headline, 0, np.inf)
        for level in reversed(self.levels):
            np.minimum.at(steps_down, parents[level], steps_down[level] + 1)
        for level in self.levels:
            steps_up[level] = np.where(
                contains_headline[level], 0, steps_up[parents[level]] + 1
            )
            steps_down[level] = np.where(
                contains_headline[level], steps_down[level], steps_down[parents[level]]
            )
        last_headline = np.maximum(
            np.maximum.accumulate(np.where(is_headline, self.nodes, 0)), roots
        )
        links_before = self._before(self.own_links)
        return {
            "holds_headline": contains_headline,
            "after_headline": self._before(is_headline.astype(float)) > 0,
            "headline_distance": np.where(contains_headline[roots], steps_up, -1),
            "headline_depth": np.where(contains_headline[roots], steps_down, -1),
            "links_since_headline": links_before - links_before[last_headline],
        }

    def _of_cues(self) -> dict[str, np.ndarray]:
        """Return features of the element with the strongest cue among each node and its ancestors, or -1 if none."""
        parents = self.parents
        cues = self.cues
        cue_source = self.nodes.copy()
        for level in self.levels:
            cue_source[level] = np.where(
                cues[level] >= cues[cue_source[parents[level]]],
                level,
                cue_source[parents[level]],
            )
        sibling_tag_group = np.unique(
            parents * (self.tags.max(initial=0) + 1) + self.tags, return_inverse=True
        )[1]
        has_strong_cue = cues >= CueStrength.EVERYDAY_WORD_AS_NAME
        descendant_cue_count = self.summed(has_strong_cue) - has_strong_cue
        # The id of a plain-text section is likely an anchor generated from its topic.
        is_anchor = (
            _has_any_hint(self.hints, Hint.BY_ID)
            & _has_any_hint(self.hints, Hint.SECTION | Hint.ECHOED)
            & (cues < CueStrength.WHOLE_NAME)
        )
        is_uncued_text = _has_any_hint(self.hints, _TEXT_ELEMENT_HINTS) & (
            cues == CueStrength.NONE
        )
        is_field_container = (
            (cues == CueStrength.HOLDS_FIELD)
            & self._containers
            & ~_has_any_hint(self.hints, Hint.LIST)
        )
        # Exclude headings from these lengths, since a heading makes up much of the text in a short menu.
        outside_heading = ~self.inherited(_has_any_hint(self.hints, Hint.HEADING))
        body_length = self.summed(self.own_length * outside_heading)
        body_links = self.summed(self.own_links * outside_heading)
        cue_features = {
            "cue": cues,
            "cued_anchor": is_anchor
            & (descendant_cue_count == 0)
            & (self.links * 3 < self.length),
            "cued_text_elements_beside": self._among_children(is_uncued_text)[parents],
            "cued_prompt": is_field_container
            & (descendant_cue_count > 0)
            & (self.length < PROMPT_LENGTH),
            "cued_length": self.length,
            "cued_link_density": _share(self.links, self.length),
            "cued_only_links": body_links > 0.8 * body_length,
            "cued_inner_cues": descendant_cue_count,
            "cued_plain_siblings_alike": np.bincount(
                sibling_tag_group, ~has_strong_cue
            )[sibling_tag_group],
            "cued_text_beside": self._among_children(self.own_length)[parents],
            "cued_heading": _has_any_hint(self.hints, Hint.HEADLINE | Hint.HEADING),
            "cued_text_element": _has_any_hint(self.hints, _TEXT_ELEMENT_HINTS),
        } | {
            f"cued_{hint.name.lower()}": _has_any_hint(self.hints, hint)
            for hint in _CUED_NODE_HINTS
        }
        return {
            name: np.where(cues[cue_source] > 0, values[cue_source], -1.0)
            for name, values in cue_features.items()
        }

    def _among_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents, values, len(self.nodes))

    def _before(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root_of]


def _has_any_hint(hints: np.ndarray, hint_mask: Hint) -> np.ndarray:
    return hints & int(hint_mask) > 0


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
