"""The four sensor signals and their maintenance rule settings."""

from typing import NamedTuple


class Signal(NamedTuple):
    column: str
    daily_digits: int
    sensitivity: float
    label: str
    advice: str


# Each signal defines the decimal places of its daily mean, the relative drift that counts as a full deviation,
# a display label and inspection advice. Signal order breaks ties between equal deviations.
VIBRATION = Signal(
    "vibracao_mm_s",
    daily_digits=3,
    sensitivity=1.00,
    label="Vibração",
    advice="Programar análise de vibração e inspeção de mancais, balanceamento e alinhamento",
)
TEMPERATURE = Signal(
    "temperatura_c",
    daily_digits=2,
    sensitivity=0.25,
    label="Temperatura",
    advice="Verificar lubrificação e sistema de resfriamento; inspecionar por termografia",
)
PRESSURE = Signal(
    "pressao_bar",
    daily_digits=2,
    sensitivity=0.35,
    label="Pressão",
    advice="Inspecionar selos, válvulas e possíveis vazamentos; aferir a instrumentação",
)
CURRENT = Signal(
    "corrente_a",
    daily_digits=1,
    sensitivity=0.40,
    label="Corrente",
    advice="Verificar carga do motor, isolamento elétrico e sobrecorrente",
)
SIGNALS = (VIBRATION, TEMPERATURE, PRESSURE, CURRENT)
SIGNAL_COLUMNS = [signal.column for signal in SIGNALS]

# A machine is degrading when the absolute relative drift of any of these signals exceeds its threshold.
DRIFT_LIMITS = {VIBRATION: 0.10, TEMPERATURE: 0.05}
