"""Statistical tests, as column expressions, for whether a token is uniformly random in its encoding.

Each test returns a log p-value under the null hypothesis that the token is random. Keys and
tokens pass. Names, paths, counters and repeated patterns are rejected.
"""

from math import pi, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.llm.expressions import let, total

# Alphabets in ascending order of size, each split into its character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}


def infer_encoding(token: Column) -> Column:
    """Return the smallest encoding whose alphabet covers the token, as a struct of `name` and `classes`.

    Returns null if no encoding matches, or if the token is a plain word or number, i.e. it does
    not mix at least two of digits, uppercase letters and lowercase letters.
    """
    n_char_classes = sum(
        token.rlike(pattern).cast("int") for pattern in ("[0-9]", "[A-Z]", "[a-z]")
    )
    candidates = (
        F.when(
            F.btrim(token, F.lit("".join(classes))) == "",
            F.struct(F.lit(name).alias("name"), F.lit(list(classes)).alias("classes")),
        )
        for name, classes in ENCODINGS.items()
    )
    return F.when(n_char_classes >= 2, F.coalesce(*candidates))


def run_randomness_tests(token: Column, classes: Column) -> Column:
    """Return the log p-values of the symbol uniformity, class uniformity, runs and serial correlation tests."""

    def run_tests(alphabet: Column, characters: Column) -> Column:
        def get_class_index(character: Column) -> Column:
            return F.array_position(
                F.transform(classes, lambda char_class: char_class.contains(character)),
                True,
            )

        counts = F.transform(
            classes,
            lambda char_class: F.size(
                F.filter(characters, lambda c: char_class.contains(c))
            ),
        )
        values = F.transform(
            characters, lambda character: F.instr(alphabet, character) - 1
        )
        return let(
            counts.cast("array<double>"),
            lambda class_counts: F.array(
                _symbol_uniformity_test(token, alphabet),
                _class_uniformity_test(class_counts, classes, F.length(alphabet)),
                let(
                    F.transform(characters, get_class_index),
                    lambda sequence: _runs_test(sequence, class_counts),
                ),
                _serial_correlation_test(values, F.length(alphabet)),
            ),
        )

    return let(
        F.array_join(classes, ""),
        lambda symbols: let(
            F.split(token, ""), lambda chars: run_tests(symbols, chars)
        ),
    )


def fisher_combination(log_p_values: Column) -> Column:
    """Combine four log p-values into one using Fisher's method (chi-squared with eight degrees of freedom)."""
    return let(
        -total(log_p_values), lambda x: F.log1p(x + x * x / 2 + x * x * x / 6) - x
    )


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on symbol counts, with a continuity correction because the counts are small."""
    size = F.length(token)
    alphabet_size = F.length(alphabet)
    sum_squares = total(
        F.transform(
            F.split(alphabet, ""),
            lambda symbol: (size - F.length(F.replace(token, symbol))) ** 2,
        )
    )
    return _chi_squared_log_sf(
        alphabet_size * (sum_squares - 1) / size - size, alphabet_size - 1
    )


def _class_uniformity_test(
    counts: Column, classes: Column, alphabet_size: Column
) -> Column:
    """Run a chi-squared test on character class counts. It has power on tokens too short for the per-symbol test."""

    def chi_squared_term(count: Column, char_class: Column) -> Column:
        return let(
            total(counts) * F.length(char_class) / alphabet_size,
            lambda expected: (count - expected) ** 2 / expected,
        )

    return _chi_squared_log_sf(
        total(F.zip_with(counts, classes, chi_squared_term)), F.size(classes) - 1
    )


def _runs_test(sequence: Column, counts: Column) -> Column:
    """Run the Wald-Wolfowitz test for too few class transitions, given the count of each class.

    The test is one-sided: human-chosen secrets tend to alternate too often, so excess transitions
    do not indicate a benign token.
    """
    size = F.size(sequence).cast("double")
    transitions = F.size(F.filter(sequence, lambda x, i: x != F.get(sequence, i - 1)))
    sum_squares = total(F.transform(counts, lambda n: n * n))
    sum_cubes = total(F.transform(counts, lambda n: n * n * n))
    variance = (
        sum_squares * (sum_squares + size * (size + 1)) - 2 * size * sum_cubes - size**3
    ) / (size**2 * (size - 1))
    return _one_sided_log_p(
        (size - sum_squares / size - transitions - 0.5)
        / F.sqrt(F.greatest(variance, F.lit(1e-9)))
    )


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    """Test the lag-1 autocorrelation of the symbol values, using their known mean and variance."""

    def compute_z_score(centred: Column) -> Column:
        products = F.transform(
            centred, lambda x, i: x * F.coalesce(F.get(centred, i - 1), F.lit(0.0))
        )
        return (
            total(products)
            / ((alphabet_size * alphabet_size - 1) / 12)
            / F.sqrt(F.size(centred) - 1)
        )

    return _two_sided_log_p(
        F.abs(
            let(
                F.transform(values, lambda x: x - (alphabet_size - 1) / 2),
                compute_z_score,
            )
        )
    )


def _chi_squared_log_sf(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared log survival function with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _one_sided_log_p((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _one_sided_log_p(z_score: Column) -> Column:
    return let(
        z_score,
        lambda z: F.when(z >= 0, _normal_log_sf(z)).otherwise(
            F.log1p(-F.exp(_normal_log_sf(-z)))
        ),
    )


def _two_sided_log_p(abs_z_score: Column) -> Column:
    return let(
        abs_z_score,
        lambda z: F.least(_normal_log_sf(z) + F.log(F.lit(2.0)), F.lit(0.0)),
    )


def _normal_log_sf(z: Column) -> Column:
    """Return the log of the normal upper tail for z >= 0, approximated within 0.3% (Börjesson and Sundberg, 1979)."""
    return -z * z / 2 - F.log(sqrt(2 * pi) * (0.661 * z + 0.339 * F.sqrt(z * z + 5.51)))
