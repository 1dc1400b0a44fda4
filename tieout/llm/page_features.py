"""Language-independent DOM node features for the content extraction model."""

from operator import attrgetter

import numpy as np

from tieout.llm.dom import CUE_BITS, TEXT_TAG, parse_html

# Tags grouped by their role in the page layout. All unlisted tags share one additional group.
_TAG_GROUPS = (
    TEXT_TAG,
    "p",
    "div",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dt dd",
    "td th",
    "blockquote pre",
    "ul ol dl table tr",
)
_GROUP_BY_TAG = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_ONE_HOT = np.eye(len(_TAG_GROUPS) + 1, dtype=np.float32)
_ALL_CUES = np.array(list(CUE_BITS.values()))
_CONTENT_CUES = CUE_BITS["main"] | CUE_BITS["article"] | CUE_BITS["content"]
_HEADER_CUES = CUE_BITS["header"] | CUE_BITS["menu"]
_STORY_CHARS = 60
_NUMERIC_FIELDS_GETTER = attrgetter(
    "parent", "depth", "cues", "chars", "link_chars", "end"
)


class PageNodes:
    """DOM nodes of a batch of pages, indexed consecutively, with their ``page``, ``parent``, ``depth`` and ``text``."""

    def __init__(self, pages: list[str]):
        parsed_pages = [parse_html(html) for html in pages]
        nodes = [node for page in parsed_pages for node in page]
        self.n_pages = len(pages)
        self.page = np.repeat(
            np.arange(len(pages)), [len(page) for page in parsed_pages]
        )
        self.root = np.searchsorted(self.page, self.page)
        numeric_fields = np.array(
            [_NUMERIC_FIELDS_GETTER(node) for node in nodes], np.int64
        ).reshape(-1, 6)
        parent, self.depth, self.cues, self.chars, self.link_chars, end = (
            numeric_fields.T
        )
        self.parent, self.end = self.root + np.maximum(parent, 0), self.root + end
        self.group = np.array(
            [_GROUP_BY_TAG.get(node.tag, len(_TAG_GROUPS)) for node in nodes], np.int64
        )
        self.is_text = self.group == _GROUP_BY_TAG[TEXT_TAG]
        self.text = [node.text for node in nodes]

    def features(self) -> np.ndarray:
        """Build one feature row per node: tag group, own and inherited cues, text statistics and page position."""
        own_cues, inherited_cues = self._cues()
        is_boilerplate = inherited_cues & ~_CONTENT_CUES != 0
        prose_chars = np.where(
            self.is_text & ~is_boilerplate, self.chars - self.link_chars, 0
        )
        subtree_prose = self.sum_below(prose_chars)
        link_density = self.link_chars / np.maximum(self.chars, 1)

        columns = [
            np.ones(len(own_cues)),
            _ONE_HOT[self.group],
            _ONE_HOT[self.group[self.parent]] * self.is_text[:, None],
            own_cues[:, None] & _ALL_CUES != 0,
            inherited_cues[:, None] & _ALL_CUES != 0,
            is_boilerplate,
            np.minimum(np.log1p(self.chars), 7) / 4,
            link_density,
            link_density > 0.8,
            link_density[self.parent[self.parent]],
            subtree_prose / np.maximum(subtree_prose[self.root], 1),
            *(
                mask
                for landmark in self._landmarks(own_cues, inherited_cues, prose_chars)
                for mask in self._sides(landmark)
            ),
        ]
        return np.hstack(
            [column.reshape(len(own_cues), -1) for column in columns], dtype=np.float32
        )

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def _cues(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's own cue bitmask, and its union with those of all its ancestors.

        Boilerplate cues override content cues, so ``comment-body`` counts as a comment. The exception is a wrapper that
        contains the main element, or a headline and most of the page's text: its boilerplate cues are ignored.
        """
        contains_main = (
            self.sum_below(self.cues & ~CUE_BITS["content"] == CUE_BITS["main"]) > 0
        )
        is_wrapper = (2 * self.chars > self.chars[self.root]) & (
            self.cues & _HEADER_CUES == 0
        )
        is_wrapper &= self.sum_below(self.group == _GROUP_BY_TAG["h1"]) > 0
        boilerplate_cues = np.where(
            contains_main | is_wrapper, 0, self.cues & ~_CONTENT_CUES
        )
        own_cues = np.where(
            boilerplate_cues, boilerplate_cues, self.cues & _CONTENT_CUES
        )
        inherited_cues = own_cues.copy()
        for level in group_nodes_by_depth(self.depth)[1:]:
            inherited_cues[level] |= inherited_cues[self.parent[level]]
        return own_cues, inherited_cues

    def _landmarks(
        self, own_cues: np.ndarray, inherited_cues: np.ndarray, prose_chars: np.ndarray
    ) -> list[np.ndarray]:
        """Return, for each node, the indices of the landmarks that help locate the article on its page.

        The landmarks are the element with the most prose in its own paragraphs, the element marked as the article, the
        headline, the headline's section, and that same section if it has body text besides the headline.
        """
        subtree_prose = self.sum_below(prose_chars)
        grandparent = self.parent[self.parent]
        container = np.where(
            self.group[self.parent] == _GROUP_BY_TAG["td"], self.parent, grandparent
        )
        densest = self._best(np.bincount(container, prose_chars, len(prose_chars)))
        article = self._best(np.where(own_cues & CUE_BITS["article"], subtree_prose, 0))

        in_header = inherited_cues & CUE_BITS["header"] != 0
        is_headline = (self.group == _GROUP_BY_TAG["h1"]) & (
            inherited_cues & ~(_CONTENT_CUES | CUE_BITS["header"]) == 0
        )
        is_headline &= ~in_header | (inherited_cues & _CONTENT_CUES != 0)
        scope = np.where(in_header, grandparent, self.parent)
        headline = self._best(
            np.where(
                is_headline, (subtree_prose[scope] + 1) * (self.depth[scope] + 1), 0
            )
        )
        section = np.where(headline >= 0, scope[headline], -1)
        has_body_text = (
            subtree_prose[section] - subtree_prose[headline]
            > _STORY_CHARS + self.link_chars[section]
        )
        return [
            densest,
            article,
            headline,
            section,
            np.where(has_body_text, section, -1),
        ]

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return the top-scoring node on each node's page (the last one on ties), or -1 if no score is positive."""
        best = np.lexsort((scores, self.page))[self.end[self.root] - 1]
        return np.where(scores[best] > 0, best, -1)

    def _sides(self, landmark: np.ndarray) -> list[np.ndarray]:
        """Return masks for whether each node is inside, an ancestor of, before or after its page's landmark."""
        node_indices = np.arange(len(landmark))
        starts_before = node_indices < landmark
        starts_after = node_indices >= self.end[landmark]
        masks = [
            ~starts_before & ~starts_after,
            starts_before & (self.end > landmark),
            self.end <= landmark,
            starts_after,
        ]
        return [mask & (landmark >= 0) for mask in masks]


def group_nodes_by_depth(depth: np.ndarray) -> list[np.ndarray]:
    """Group node indices by depth, starting with the roots."""
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
